"""RAW to SILVER, and SILVER to GOLD, per micro-batch.

Each micro-batch of new RAW rows is normalised and deduplicated on its own:
rows are keyed by staged file as well as by (cert_sha256, domain), and a file
always arrives whole in one micro-batch, so the result is the same however
files are grouped into batches. The same callback scores the batch's silver
rows and writes the gold alerts next to them; scoring has no dependence
between rows, so gold over all batches equals scoring over all of SILVER.
Both writes are per batch folder and replay-safe.

GOLD is kept per generation of reference data: ``<gold>/dims=<fingerprint>``
holds the alerts scored with one version of brands, whitelist, combo terms
and weights, and ``<gold>/_current`` names the generation readers use. The
reference data are looked at with every micro-batch and, for times without new
rows, by a stream of clock ticks (``start_reference_watch``). When they have
changed, every committed SILVER batch is scored again into a new generation
(keeping the batch ids, so a replayed batch is still written once), and only
then does ``_current`` switch.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ctsentry import schemas
from ctsentry.config import DEFAULT_SETTINGS, Settings
from ctsentry.functions.dimensions import dimension_fingerprint
from ctsentry.functions.timeconv import utc_now_ntz
from ctsentry.operators import scoring, silver, whitelist
from ctsentry.session import scratch_path
from ctsentry.sources import batches
from ctsentry.streaming.raw import limited_reader


def silver_batch(raw_batch: DataFrame, loaded_at=None) -> DataFrame:
    """Silver rows of one batch of RAW rows, deduplicated per staged file."""
    rows = silver.silver_rows(raw_batch, batch_keys=["file_name"])
    return rows.select(*schemas.SILVER_COLUMNS,
                       (loaded_at if loaded_at is not None else utc_now_ntz()).alias("loaded_at"),
                       "file_name")


def gold_batch(silver_rows: DataFrame, brands: DataFrame, terms: DataFrame,
               settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    kept = whitelist.drop_whitelisted(silver_rows, whitelist.legit_domains(brands))
    return scoring.alerts(kept, brands, terms, settings, extra_columns=["file_name"])


def write_silver(rows: DataFrame, silver_path: str, batch_id: int) -> None:
    """Write one batch of SILVER rows by day seen.

    The rows are brought together by day first; otherwise every task would write a
    file for each day it holds, and files would outgrow the rows.
    """
    batches.write_batch(rows.hint("rebalance", "seen_date"), silver_path, batch_id, ["seen_date"])


def _generation(fingerprint: str) -> str:
    return f"dims={fingerprint[:16]}"


def current_gold_path(spark: SparkSession, gold_path: str) -> str:
    """The folder of the generation readers should use."""
    current = batches.read_text(spark, f"{gold_path}/_current")
    return f"{gold_path}/{current.strip()}" if current else gold_path


def _committed(spark: SparkSession, root: str, schema) -> DataFrame:
    """The rows of all committed batch folders under ``root``."""
    folders = [f"{root}/batch_id={i}" for i in batches.child_numbers(spark, root, "batch_id")]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*folders)


class AlertTable:
    """The alerts of all stored SILVER batches under the reference data as they stand now.

    ``reference`` reads the current brands and combo terms anew at each call. One
    table may be used by several streams of one application at a time.
    """

    def __init__(self, spark: SparkSession, silver_path: str, gold_path: str,
                 reference: Callable[[], tuple[DataFrame, DataFrame]],
                 settings: Settings = DEFAULT_SETTINGS):
        self.spark, self.silver_path, self.gold_path = spark, silver_path, gold_path
        self.reference, self.settings = reference, settings
        self._lock = threading.Lock()

    def _follow(self) -> tuple[str, DataFrame, DataFrame]:
        brands, terms = self.reference()
        name = _generation(dimension_fingerprint(brands, terms, self.settings))
        path = f"{self.gold_path}/{name}"
        current = batches.read_text(self.spark, f"{self.gold_path}/_current")
        if current is None or current.strip() != name:
            self._rebuild(path, brands, terms)
            batches.write_text(self.spark, f"{self.gold_path}/_current", name)
        return path, brands, terms

    def _rebuild(self, path: str, brands: DataFrame, terms: DataFrame) -> None:
        """Score every committed SILVER batch into ``path``, batch by batch id."""
        rows = _committed(self.spark, self.silver_path, schemas.STREAM_SILVER)
        kept = whitelist.drop_whitelisted(rows, whitelist.legit_domains(brands))
        alerts = scoring.alerts(kept, brands, terms, self.settings,
                                extra_columns=["file_name", "batch_id"])
        ids = batches.child_numbers(self.spark, self.silver_path, "batch_id")
        if ids:
            (alerts.hint("rebalance", "batch_id").write.mode("overwrite")
                   .partitionBy("batch_id").parquet(path))
        for i in ids:
            batches.write_text(self.spark, f"{path}/batch_id={i}/{batches.SUCCESS}", "")

    def follow_reference(self) -> None:
        """Score everything again if the reference data have changed."""
        with self._lock:
            self._follow()

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store one batch of SILVER rows and their alerts; a replay changes nothing."""
        with self._lock:
            # first the change, if any, so that no batch is scored with outdated reference data
            path, brands, terms = self._follow()
            write_silver(rows, self.silver_path, batch_id)
            batches.write_batch(gold_batch(rows.drop("seen_date"), brands, terms, self.settings),
                                path, batch_id)


def start_silver_stream(spark: SparkSession, raw_path: str, silver_path: str, checkpoint: str,
                        alerts: AlertTable | None = None, once: bool = True,
                        every: str = "1 minute",
                        max_files_per_trigger: int | None = None,
                        max_bytes_per_trigger: int | None = None) -> StreamingQuery:
    """Follow the RAW table; write SILVER (and the alerts, if a table is given) for every
    new micro-batch. Empty micro-batches write nothing."""
    raw = (limited_reader(spark, max_files_per_trigger, max_bytes_per_trigger)
           .schema(schemas.RAW).parquet(raw_path))
    if alerts is not None:
        alerts.follow_reference()

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        rows = silver_batch(batch).withColumn("seen_date", F.to_date("seen_at")).persist()
        try:
            if alerts is None:
                write_silver(rows, silver_path, batch_id)
            else:
                alerts.add(rows, batch_id)
        finally:
            rows.unpersist()

    writer = raw.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=every)
    return writer.start()


def start_reference_watch(alerts: AlertTable, every: str = "1 minute") -> StreamingQuery:
    """Take up changed reference data also while no new rows arrive.

    Run it beside the silver stream that fills ``alerts``, in the same application.
    """
    spark = alerts.spark
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    return (ticks.writeStream.foreachBatch(lambda batch, batch_id: alerts.follow_reference())
                 .option("checkpointLocation", scratch_path(spark, "reference-watch"))
                 .trigger(processingTime=every).start())


def read_stream_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """All rows of the micro-batches that the silver stream has committed."""
    return _committed(spark, silver_path, schemas.STREAM_SILVER).select(
        *schemas.SILVER.fieldNames(), "file_name")


def read_stream_gold(spark: SparkSession, gold_path: str) -> DataFrame:
    """The alerts of the current generation."""
    return _committed(spark, current_gold_path(spark, gold_path), schemas.STREAM_ALERTS).select(
        *schemas.ALERT_COLUMNS, "file_name")
