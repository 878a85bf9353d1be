"""Keeping a stored alert table equal to scoring over all of SILVER.

The table lies in buckets by the day a name was seen, since new rows are mostly of new
days and then leave the buckets of earlier days as they are. For each bucket it is recorded
what SILVER rows it was scored from, as their number and the sum of their hashes. A
refresh reads SILVER once to compare these, and scores only the buckets that differ:
those with new rows, however late they were committed, and those that lost or changed
some. Other reference data or weights than before make every bucket differ.

Each refresh writes the buckets it scored into a folder of its own and then a list of
which folder holds which bucket. Readers follow the last list, so they see either the
table before or the one after a refresh.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctsentry import schemas
from ctsentry.config import DEFAULT_SETTINGS, Settings
from ctsentry.functions.dimensions import dimension_fingerprint
from ctsentry.operators import scoring, whitelist
from ctsentry.sources import batches

#: Parts of the table that are scored and written apart; a stored table keeps its number.
BUCKETS = 256
KEYS = ["cert_sha256", "domain", "brand_name"]


def _bucket(buckets: int) -> Column:
    """Days in a row lie in different buckets; rows without a time share the first one."""
    day = F.date_diff(F.to_date("seen_at"), F.lit("1970-01-01").cast("date"))
    return F.coalesce(F.pmod(day, F.lit(buckets)), F.lit(0)).cast("int")


def _row_hash() -> Column:
    """A hash of all SILVER columns; nulls leave a hash as it is, so their places go in too."""
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in schemas.SILVER_COLUMNS])
    return F.xxhash64(*schemas.SILVER_COLUMNS, nulls)


def _last_list(spark: SparkSession, store_path: str) -> tuple[int, dict]:
    done = batches.text_numbers(spark, f"{store_path}/lists")
    if not done:
        return 0, {"reference": None, "count": BUCKETS, "buckets": {}}
    return done[-1], json.loads(batches.read_text(spark, f"{store_path}/lists/{done[-1]}.json"))


def read_alerts(spark: SparkSession, store_path: str) -> DataFrame:
    """The stored alert table as the last refresh left it."""
    _, stored = _last_list(spark, store_path)
    folders = [b["folder"] for b in stored["buckets"].values() if b["folder"]]
    if not folders:
        return spark.createDataFrame([], schemas.ALERTS)
    return spark.read.schema(schemas.ALERTS).parquet(*[f"{store_path}/{f}" for f in folders])


def refresh_alerts(spark: SparkSession, store_path: str, silver_rows: DataFrame,
                   brands: DataFrame, terms: DataFrame,
                   settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Make the stored alert table hold the alerts of ``silver_rows`` (all of SILVER); return it.

    Alerts of buckets that did not change keep their ``scored_at``.
    """
    number, stored = _last_list(spark, store_path)
    reference = dimension_fingerprint(brands, terms, settings)
    rows = silver_rows.withColumn("bucket", _bucket(stored["count"]))
    found = {str(r["bucket"]): f"{r['rows']}:{r['hashes']}" for r in rows.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(_row_hash().cast("decimal(20,0)")).alias("hashes")).collect()}
    old = stored["buckets"] if stored["reference"] == reference else {}
    changed = [k for k, rows_of in found.items() if old.get(k, {}).get("rows") != rows_of]
    listed = {k: old[k] for k in found if k not in changed}
    if changed:
        kept = whitelist.drop_whitelisted(rows.filter(F.col("bucket").isin(*map(int, changed))),
                                          whitelist.legit_domains(brands))
        folder = f"alerts-{number + 1}"
        (scoring.alerts(kept, brands, terms, settings, extra_columns=["bucket"])
                .hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket")
                .parquet(f"{store_path}/{folder}"))
        written = set(batches.child_names(spark, f"{store_path}/{folder}"))
        listed |= {k: {"rows": found[k], "folder": f"{folder}/bucket={k}"
                       if f"bucket={k}" in written else None} for k in changed}
    batches.write_text(spark, f"{store_path}/lists/{number + 1}.json", json.dumps(
        {"reference": reference, "count": stored["count"], "buckets": listed}))
    return read_alerts(spark, store_path)


def retract_alerts(spark: SparkSession, store_path: str, silver_rows: DataFrame,
                   brands: DataFrame, terms: DataFrame,
                   settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Refresh the stored alert table under changed ``brands``; return the alerts that this took out.

    ``reason`` is the first that applies: ``brand_removed``, ``whitelisted`` or
    ``below_threshold``. Pairs that still alert, with whatever score, were not taken out.
    """
    before = read_alerts(spark, store_path)
    after = refresh_alerts(spark, store_path, silver_rows, brands, terms, settings).select(
        *[F.col(k).alias(f"_{k}") for k in KEYS])
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in KEYS]
    gone = whitelist.flag_whitelisted(before.join(after, same, "left_anti"),
                                      whitelist.legit_domains(brands))
    names = brands.select(F.col("brand_name").alias("_kept_brand")).distinct()
    reason = (F.when(F.col("_kept_brand").isNull(), "brand_removed")
               .when(F.col("whitelisted"), "whitelisted").otherwise("below_threshold"))
    return (gone.join(names, F.col("brand_name") == F.col("_kept_brand"), "left")
                .select("domain", "brand_name", "cert_sha256", "attack_type", "threat_score",
                        "severity", "seen_at", reason.alias("reason")))
