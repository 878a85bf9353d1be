"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

Fingerprints within the radius agree on at least one of ``radius + 1`` blocks of
their bits, so only those sharing a block are compared, in tiles of bounded
size: exclusive-or and bit counts over whole numpy tiles, ordered by population
count, so that tiles whose counts differ by more than the radius are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ctsentry.functions.components import components
from ctsentry.functions.ranking import first_per_key
from ctsentry.llm.batches import add_text_columns
from ctsentry.session import checkpoint_dir, pickle_by_value

#: Fingerprints that one comparison task holds of a block value, twice at most.
GROUP_ROWS = 4096
TILE_ROWS = 512


def simhash(text: str, words: int = 4) -> int:
    """Bits set in over half the hashes of the text's shingles of ``words`` words.

    ASCII capitals count as small letters. A shorter text is one shingle; a text
    without words has the fingerprint 0.
    """
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    shingles = ([b" ".join(found)] if len(found) < words
                else map(b" ".join, zip(*[found[i:] for i in range(words)])))
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], "<u8")
    counts = sum(np.unpackbits(hashes[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1,
                               bitorder="little").sum(axis=0, dtype=np.int64)
                 for i in range(0, len(hashes), 65536))
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(documents: DataFrame, words: int = 4) -> DataFrame:
    """``documents`` with the SimHash ``fingerprint`` of ``text`` as a signed long."""

    def start():
        return lambda texts: [pa.array(np.array([simhash(t, words) for t in texts.to_pylist()],
                                                np.uint64).view(np.int64))]

    pickle_by_value(__name__)
    return add_text_columns(documents, StructType([StructField("fingerprint", LongType())]), start)


def linked_in_tiles(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the place of one that stands for all it is linked to.

    Links are pairs at ``radius`` or fewer differing bits and whatever these connect.
    """
    order = np.argsort(np.bitwise_count(prints), kind="stable")
    values = prints[order]
    weights = np.bitwise_count(values).astype(np.int64)
    roots = np.arange(len(values))
    for i in range(0, len(values), TILE_ROWS):
        tile = values[i:i + TILE_ROWS, None]
        for j in range(i, len(values), TILE_ROWS):
            if weights[j] - weights[min(i + TILE_ROWS, len(values)) - 1] > radius:
                break
            a, b = np.nonzero(np.bitwise_count(tile ^ values[None, j:j + TILE_ROWS]) <= radius)
            roots = _join(roots, a + i, b + j)
    out = np.empty(len(values), np.int64)
    out[order] = order[roots]
    return out


def _join(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while True:
        apart = roots[a] != roots[b]
        if not apart.any():
            return roots
        a, b = a[apart], b[apart]
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        np.minimum.at(roots, high, low)
        while (roots != (up := roots[roots])).any():
            roots = up


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Edges between distinct fingerprints that connect all pairs within ``radius`` bits.

    A block value shared by more than ``GROUP_ROWS`` fingerprints is dealt into
    parts by hash; every two parts meet in a group of their own.
    """
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    value = F.col("fingerprint")
    blocks = F.array(*[
        F.shiftrightunsigned(F.shiftleft(value, 64 - high), 64 - high + low)
        for low, high in zip(edges, edges[1:])])
    keyed = (prints.select("fingerprint").distinct()
                   .select("fingerprint", F.posexplode(blocks).alias("block", "bits")))
    large = (keyed.groupBy("block", "bits").agg(F.count(F.lit(1)).alias("rows"))
                  .filter(F.col("rows") > GROUP_ROWS)
                  .withColumn("parts", F.ceil(F.col("rows") / GROUP_ROWS).cast("int")).drop("rows"))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                           lambda other: F.struct(F.least(other, F.col("part")).alias("one"),
                                                  F.greatest(other, F.col("part")).alias("two")))
    groups = (keyed.join(large, ["block", "bits"], "left")
                   .withColumn("parts", F.coalesce("parts", F.lit(1)))
                   .withColumn("part", part)
                   .select("fingerprint", "block", "bits", F.explode(meetings).alias("parts"))
                   .groupBy("block", "bits", "parts")
                   .agg(F.collect_list("fingerprint").alias("prints"))
                   .filter(F.size("prints") > 1).select("prints"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("prints")
            values = column.flatten().to_numpy()
            ends = np.cumsum(column.value_lengths().to_numpy())
            found = []
            for begin, end in zip([0, *ends[:-1].tolist()], ends.tolist()):
                own = values[begin:end]
                roots = own[linked_in_tiles(own.view(np.uint64), radius)]
                found.append(np.stack([own, roots])[:, own != roots])
            a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    pickle_by_value(__name__)
    return groups.mapInArrow(run, "a long, b long")


def near_duplicate_groups(documents: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, label, component_id)`` for every row of ``documents``.

    ``component_id`` is the smallest id among all documents that chains of
    fingerprints at most ``radius`` bits apart reach; null only where none of them
    has an id. ``label`` is the group's smallest fingerprint, which tells groups apart
    where ids repeat. Null, empty and blank texts share the fingerprint 0.
    """
    checkpoint_dir(documents.sparkSession)
    prints = (add_fingerprints(documents.select("doc_id", "text"), words)
              .select("doc_id", "fingerprint").checkpoint())
    labels = components(fingerprint_links(prints, radius)).toDF("fingerprint", "label")
    # copies collapse to one row for each fingerprint before groups are formed
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    grouped = (first.join(labels, "fingerprint", "left")
                    .withColumn("label", F.coalesce("label", "fingerprint")))
    smallest = grouped.groupBy("label").agg(F.min("first_id").alias("component_id"))
    found = grouped.join(smallest, "label").select("fingerprint", "label", "component_id")
    return (prints.join(found, "fingerprint")
                  .select("doc_id", "fingerprint", "label", "component_id"))


def keep_one_of_each(documents: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """``documents`` with one row of each group of near duplicates: that of the smallest id.

    Where rows repeat that id, the first by fingerprint and text stays; a group
    without any id keeps one row as well.
    """
    groups = near_duplicate_groups(documents, words, radius)
    kept = (groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
                  .groupBy("label", "component_id").agg(F.min("fingerprint").alias("_print"))
                  .select(F.coalesce(F.col("component_id").cast("string"), F.lit(""))
                          .alias("_id"), "_print"))
    rows = (add_fingerprints(documents, words).withColumnRenamed("fingerprint", "_print")
            .withColumn("_id", F.coalesce(F.col("doc_id").cast("string"), F.lit(""))))
    return (first_per_key(rows.join(kept, ["_id", "_print"], "left_semi"), ["_id", "_print"],
                          [F.col("text").asc_nulls_last()])
            .select(*[f"`{c}`" for c in documents.columns]))
