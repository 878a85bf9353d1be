"""The RAW and SILVER tables as Parquet folders.

RAW keeps the parsed message as a VARIANT column. SILVER is laid out by
``seen_date`` (the UTC day of ``seen_at``) so that day filters prune folders;
both are appended to, never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ctsentry import schemas
from ctsentry.functions.timeconv import utc_now_ntz
from ctsentry.sources.batches import exists


def append_raw(raw: DataFrame, path: str) -> None:
    """Append RAW rows, leaving out files the table already holds, so a rerun
    over the same staged files loads nothing twice."""
    spark = raw.sparkSession
    rows = raw.select("v", "file_name", "loaded_at")
    if exists(spark, path):
        loaded = read_raw(spark, path).select("file_name").distinct()
        rows = rows.join(loaded, "file_name", "left_anti").select("v", "file_name", "loaded_at")
    rows.write.mode("append").parquet(path)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.RAW).parquet(path)


def with_seen_date(rows: DataFrame) -> DataFrame:
    return rows.withColumn("seen_date", F.to_date("seen_at"))


def append_silver(rows: DataFrame, path: str) -> None:
    """Append silver rows, stamping ``loaded_at`` when the rows carry none."""
    if "loaded_at" not in rows.columns:
        rows = rows.withColumn("loaded_at", utc_now_ntz())
    # Rebalance by day: Spark sizes the write tasks adaptively, splitting a hot
    # day over several files and merging small days, instead of every task
    # writing one small file per day.
    (with_seen_date(rows.select(*schemas.SILVER.fieldNames()))
        .hint("rebalance", "seen_date")
        .write.mode("append").partitionBy("seen_date").parquet(path))


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    stored = T.StructType(schemas.SILVER.fields + [T.StructField("seen_date", T.DateType())])
    return spark.read.schema(stored).parquet(path)
