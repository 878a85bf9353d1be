"""Top row per key and a distributed global rank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ctsentry.session import checkpoint_dir


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order``.

    ``row_number() = 1`` lets Catalyst plan a partial group limit before the
    shuffle, so a hot key is cut to one row per map task before it moves.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1).drop("_rn"))


def global_rank(df: DataFrame, order: list[Column], rank_col: str) -> DataFrame:
    """Add a 1-based rank in ``order`` without moving all rows into one task.

    The frame is range-partitioned and sorted, each row is tagged with its
    partition and position, and that tagged result is checkpointed so the
    positions stay fixed. Per-partition row counts (one row per partition) give
    each partition's offset. ``order`` must break all ties.
    """
    checkpoint_dir(df.sparkSession)
    tagged = (df.orderBy(*order)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"),
                                        F.min("_mid").alias("_first"))
    offsets = counts.withColumn(
        "_before",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    ranked = (tagged.join(F.broadcast(offsets.select("_pid", "_first", "_before")), "_pid")
                    .withColumn(rank_col, F.col("_before") + F.col("_mid") - F.col("_first") + 1))
    return (ranked.drop("_pid", "_mid", "_first", "_before")
                  .sortWithinPartitions(rank_col))


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str) -> DataFrame:
    """The first ``k`` rows under ``order`` with a 1-based rank; ``order`` breaks all ties.

    ``orderBy().limit()`` plans as a per-partition top-k merged once, and the
    window then runs over at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
