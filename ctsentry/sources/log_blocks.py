"""Stored log entries laid out in blocks, to be read in the order of their indexes.

A stored table mixes the entries of all logs, so each look for the next entries of one
log would read all of it. Here the entries are put in order once: every folder
``log=<digest>/first=<index>`` holds the next entries of a log from that index on, up to
a given number. A reader finds its folder by name and opens no other.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctsentry.functions.ranking import global_rank
from ctsentry.sources import batches

KEYS = ["log_url", "entry_index"]


def log_folder(url: str) -> str:
    """The name of the folder that holds what belongs to a log."""
    return "log=" + hashlib.sha256(url.encode()).hexdigest()[:16]


def write_blocks(entries: DataFrame, path: str, size: int) -> None:
    """Write ``entries`` in blocks of ``size`` indexes of a log, the last one with what is left."""
    ranked = global_rank(entries.select(*KEYS).distinct(), [F.col(k) for k in KEYS], "_rank")
    least = ranked.groupBy("log_url").agg(F.min("_rank").alias("_least"))
    placed = (ranked.join(F.broadcast(least), "log_url")
                    .select(*KEYS, F.floor((F.col("_rank") - F.col("_least")) / size).alias("_block")))
    firsts = placed.groupBy("log_url", "_block").agg(F.min("entry_index").alias("first"))
    (entries.join(placed.join(firsts, ["log_url", "_block"]).drop("_block"), KEYS)
            .withColumn("log", F.substring(F.sha2("log_url", 256), 1, 16))
            .hint("rebalance", "log", "first")
            .write.partitionBy("log", "first").parquet(path))


@contextmanager
def laid_out(spark: SparkSession, entries: DataFrame, parent: str, size: int) -> Iterator[str]:
    """A new folder in ``parent`` with the blocks of ``entries``; it is removed at the end."""
    path = f"{parent}/blocks-{uuid.uuid4().hex}"
    try:
        write_blocks(entries, path, size)
        yield path
    finally:
        batches.remove(spark, path)


def first_indexes(spark: SparkSession, path: str, url: str) -> list[int]:
    """The first index of each block of a log, in order."""
    return sorted(int(name.removeprefix("first="))
                  for name in batches.child_names(spark, f"{path}/{log_folder(url)}"))
