"""Keyed upsert streams: one row per key, kept across micro-batches.

Spark's streaming aggregation holds, per key, the best row seen so far (a
``min`` over a struct whose leading fields encode the preference order), in
the checkpointed state store, so restarts keep the state and replays change
nothing. Every micro-batch emits only the keys it changed (update mode).

The keyed table is a list of parts, oldest first, in which a key's newest row counts.
A micro-batch adds its changed rows as a part of their own. Parts that are not much
larger than what came after them are then merged, so that there are always few parts,
and a row is written again only as often as the table doubles, not with every
micro-batch.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ctsentry import schemas
from ctsentry.functions.timeconv import utc_now_ntz
from ctsentry.operators import silver
from ctsentry.sources import batches
from ctsentry.streaming.raw import limited_reader
from ctsentry.streaming.silver import current_gold_path


def _micros(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def latest_alert_preference() -> list[Column]:
    """Null seen time first (latest), then later seen time, then smaller fingerprint."""
    return [F.col("seen_at").isNotNull(), -_micros(F.col("seen_at")),
            F.col("cert_sha256").isNull(), F.col("cert_sha256")]


def earliest_sighting_preference() -> list[Column]:
    """Earliest seen time (null last), wildcard first, log name ascending (null last)."""
    return [F.col("seen_at").isNull(), _micros(F.col("seen_at")), ~F.col("is_wildcard"),
            F.col("ct_log").isNull(), F.col("ct_log")]


def best_per_key(df: DataFrame, keys: list[str], preference: list[Column],
                 payload: list[str]) -> DataFrame:
    """Per key, the row that sorts first under ``preference`` (a grouped ``min``
    over a struct, combined partially before the shuffle and usable on streams)."""
    fields = [p.alias(f"_p{i}") for i, p in enumerate(preference)]
    fields += [F.col(c).alias(c) for c in payload]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


def _null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def merge_into(previous: DataFrame | None, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``previous`` whose key is not updated, plus all updates (null keys match)."""
    if previous is None:
        return updates
    updated_keys = updates.select(*keys)
    kept = previous.join(updated_keys, _null_safe_keys(previous, updated_keys, keys), "left_anti")
    return kept.unionByName(updates)


def _parts(spark: SparkSession, table_path: str) -> tuple[int, dict]:
    """Number of the last batch in the table, and the table's keys and parts."""
    done = batches.text_numbers(spark, f"{table_path}/lists")
    if not done:
        return -1, {"keys": [], "parts": []}
    return done[-1], json.loads(batches.read_text(spark, f"{table_path}/lists/{done[-1]}.json"))


def _merged(spark: SparkSession, table_path: str, parts: list[dict], keys: list[str]) -> DataFrame:
    """The newest row of every key in ``parts``."""
    frames = [spark.read.parquet(f"{table_path}/{part['folder']}") for part in parts]
    return reduce(lambda newer, older: merge_into(older, newer, keys), reversed(frames))


def upsert(spark: SparkSession, changed: DataFrame, table_path: str, batch_id: int,
           keys: list[str]) -> None:
    """Put the ``changed`` rows, one per key, in place of those the table has; once per batch."""
    last, table = _parts(spark, table_path)
    if last >= batch_id:
        return

    def write(rows: DataFrame, folder: str) -> dict:
        rows.write.mode("overwrite").parquet(f"{table_path}/{folder}")
        return {"folder": folder,
                "rows": spark.read.schema(rows.schema).parquet(f"{table_path}/{folder}").count()}

    new = write(changed, f"changed={batch_id}")
    if not new["rows"]:
        return
    parts, tail = table["parts"], [new]
    while parts and parts[-1]["rows"] <= 2 * sum(part["rows"] for part in tail):
        tail = [parts[-1], *tail]
        parts = parts[:-1]
    if len(tail) > 1:
        tail = [write(_merged(spark, table_path, tail, keys), f"merged={batch_id}")]
    batches.write_text(spark, f"{table_path}/lists/{batch_id}.json",
                       json.dumps({"keys": keys, "parts": parts + tail}))


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in RocksDB, so that it may outgrow the memory."""
    wanted = {"spark.sql.streaming.stateStore.providerClass":
              "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
              "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
              "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true"}
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def start_keyed_upsert(stream: DataFrame, table_path: str, checkpoint: str, keys: list[str],
                       preference: list[Column], payload: list[str], once: bool = True,
                       every: str = "1 minute") -> StreamingQuery:
    """Maintain ``table_path`` as one row per key: the preferred row of all input so far."""
    spark = stream.sparkSession
    best = best_per_key(stream, keys, preference, payload)

    def each_batch(changed: DataFrame, batch_id: int) -> None:
        upsert(spark, changed.select(*keys, *payload), table_path, batch_id, keys)

    writer = (best.writeStream.outputMode("update").foreachBatch(each_batch)
                  .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=every)
    with _state_on_disk(spark):
        return writer.start()


LATEST_PAYLOAD = [c for c in schemas.ALERT_COLUMNS if c not in ("domain", "brand_name",
                                                                 "scored_at")]


def start_latest_alerts_stream(spark: SparkSession, gold_path: str, table_path: str,
                               checkpoint: str, once: bool = True,
                               every: str = "1 minute") -> StreamingQuery:
    """Upsert the latest alert per (domain, brand_name) as gold alerts stream in.

    A late, older row never replaces a newer one, and a replayed gold file
    changes nothing, since the preferred row is a deterministic minimum. The
    table follows the current GOLD generation: after a change of reference
    data it is rebuilt from the new generation (its own folder and
    checkpoint), since an upsert cannot retract rows.
    """
    path = current_gold_path(spark, gold_path)
    generation = path.rsplit("/", 1)[-1] if path != gold_path else "base"
    gold = spark.readStream.schema(_gold_schema(spark, path)).parquet(path)
    query = start_keyed_upsert(gold, f"{table_path}/{generation}",
                               f"{checkpoint}/{generation}", ["domain", "brand_name"],
                               latest_alert_preference(), LATEST_PAYLOAD, once, every)
    batches.write_text(spark, f"{table_path}/_current", generation)
    return query


def _gold_schema(spark: SparkSession, gold_path: str):
    return spark.read.parquet(gold_path).schema


SILVER_PAYLOAD = [c for c in schemas.SILVER.fieldNames() if c not in ("cert_sha256", "domain")]


def start_silver_dedupe_stream(spark: SparkSession, raw_path: str, table_path: str,
                               checkpoint: str, once: bool = True, every: str = "1 minute",
                               max_files_per_trigger: int | None = None,
                               max_bytes_per_trigger: int | None = None) -> StreamingQuery:
    """Keep one silver row per (cert_sha256, domain) across all micro-batches:
    the earliest sighting so far, corrected when an earlier one arrives late."""
    raw = (limited_reader(spark, max_files_per_trigger, max_bytes_per_trigger)
           .schema(schemas.RAW).parquet(raw_path))
    named = silver.homoglyph_fold(silver.domain_parts(silver.explode_domains(raw)))
    rows = named.select(*schemas.SILVER_COLUMNS, utc_now_ntz().alias("loaded_at"))
    return start_keyed_upsert(rows, table_path, checkpoint, ["cert_sha256", "domain"],
                              earliest_sighting_preference(), SILVER_PAYLOAD, once, every)


def read_keyed(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The rows of a keyed table (of its current generation, if any); None before the first."""
    current = batches.read_text(spark, f"{table_path}/_current")
    root = f"{table_path}/{current.strip()}" if current else table_path
    _, table = _parts(spark, root)
    return _merged(spark, root, table["parts"], table["keys"]) if table["parts"] else None
