"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a frame whose scan gives fewer splits than the cluster has cores.

    Parsing staged JSON is CPU-bound; a few large files would otherwise parse
    on a few cores. A scan that already has enough splits is left untouched,
    so large inputs pay no extra shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
