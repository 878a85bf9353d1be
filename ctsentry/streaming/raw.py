"""Landing folder to RAW as a file stream.

Spark's file source lists new files in modification-time order, reads each
file whole within one micro-batch (gzip is decompressed by extension), and
records consumed files in the checkpoint, so a restart or a replayed batch
loads no file twice and skips none. The Parquet sink commits through its own
log, which makes the output exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from ctsentry.operators import silver
from ctsentry.functions.timeconv import utc_now_ntz


def limited_reader(spark: SparkSession, max_files: int | None,
                   max_bytes: int | None) -> DataStreamReader:
    """A file stream reader whose micro-batches are limited by files or by bytes, not by both.

    Every micro-batch has a fixed cost, so many small files are better limited by bytes.
    Spark looks up the files of a micro-batch in tasks, by default one for each file. A
    task costs far more than a look-up, so the session is set to a few tasks for each core.
    """
    if max_files and max_bytes:
        raise ValueError("limit micro-batches by files or by bytes, not by both")
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism",
                   str(2 * spark.sparkContext.defaultParallelism))
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes))
    return reader


def staged_file_stream(spark: SparkSession, landing_dir: str,
                       max_files_per_trigger: int | None = None,
                       purge: bool = False, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Lines of newly landed files: (file_name, line)."""
    reader = limited_reader(spark, max_files_per_trigger, max_bytes_per_trigger).format("text")
    if purge:
        reader = reader.option("cleanSource", "delete")
    return (reader.load(landing_dir)
                  .select(F.col("_metadata.file_name").alias("file_name"),
                          F.col("value").alias("line")))


def raw_stream(spark: SparkSession, landing_dir: str,
               max_files_per_trigger: int | None = None, purge: bool = False,
               max_bytes_per_trigger: int | None = None) -> DataFrame:
    """RAW rows of the landing folder; ``loaded_at`` is the micro-batch time."""
    lines = staged_file_stream(spark, landing_dir, max_files_per_trigger, purge,
                               max_bytes_per_trigger)
    return silver.raw_load(lines, utc_now_ntz())


def _trigger(writer, once: bool, every: str):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime=every)


def start_raw_stream(spark: SparkSession, landing_dir: str, raw_path: str, checkpoint: str,
                     once: bool = True, every: str = "1 minute",
                     max_files_per_trigger: int | None = None,
                     purge: bool = False,
                     max_bytes_per_trigger: int | None = None) -> StreamingQuery:
    """Load landed files into the RAW Parquet table, every ``every`` or once
    over what is there (``once``). ``purge`` deletes loaded files; use it only
    on a landing folder the stream owns."""
    writer = (raw_stream(spark, landing_dir, max_files_per_trigger, purge, max_bytes_per_trigger)
              .writeStream.format("parquet").option("path", raw_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, once, every).start()
