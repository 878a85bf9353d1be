"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctsentry.session import checkpoint_dir


def components(edges: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of ``edges`` (two columns) that has another neighbour.

    ``label`` is the smallest node of the component; nulls and loops link nothing.
    Each round hangs the larger neighbours of a node on its smallest one, then
    the smaller ones likewise, until the edges form one star for each component.
    Minimums combine before the shuffle, and neighbours are never gathered in one
    row, so a node may have any number of them. Rounds grow with the logarithm of
    the longest path. The edges are checkpointed each round; those files go with
    ``spark.cleaner.referenceTracking.cleanCheckpoints``.
    """
    checkpoint_dir(edges.sparkSession)
    a, b = edges.columns
    stars = (edges.filter(F.col(a) != F.col(b))
                  .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                  .distinct().checkpoint())
    before = None
    while before != (state := _state(stars)):
        before = state
        both = stars.union(stars.select("low", "high")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.least(F.min("other"), "node").alias("root"))
        hung = (both.join(smallest, "node").filter("other > node")
                    .select(F.col("other").alias("node"), "root").distinct())
        smallest = hung.groupBy("node").agg(F.min("root").alias("least_root"))
        stars = (hung.join(smallest, "node").filter("root != least_root")
                     .select("root", "least_root").union(smallest)
                     .toDF("high", "low").distinct().checkpoint())
    return stars.toDF("node", "label")


def _state(stars: DataFrame) -> tuple:
    """A checksum of the edges, equal only for equal sets of them."""
    return tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")),
                           F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first())
