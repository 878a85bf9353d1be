"""Packing documents into training sequences along a space-filling curve.

Every document is a vector of hashed words, projected to a few dimensions. The
Hilbert curve through that space puts similar documents near each other, so
documents sorted by their place on it and packed one after another share
sequences with their like.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctsentry.llm.batches import text_slices
from ctsentry.llm.hashing import WordHasher
from ctsentry.llm.words import WordTokens, kept_in_worker
from ctsentry.session import pickle_by_value

DIMENSIONS, BITS = 4, 12
#: Rows looked at for each partition, to find where the partitions begin.
SAMPLED_ROWS = 100
PIECES = ("doc_id long, start long, length long, tokens binary, doc_tokens long, "
          "sequence_id long, offset long")


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places on the Hilbert curve of points with whole coordinates under ``2**bits``.

    J. Skilling, Programming the Hilbert curve (2004), over all points at once.
    """
    x = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for axis in x:
            turned = (axis & bit) > 0
            swapped = np.where(turned, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(turned, below, swapped)
            axis ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    flips = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flips
    keys = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << 1 | (axis >> level & 1)
    return keys


def project(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Coordinates of each text: means over its words of one sign for each dimension."""
    signs = np.stack([(hashes >> np.uint64(7 * d + 3) & np.uint64(1)).astype(np.int64) * 2 - 1
                      for d in range(DIMENSIONS)])
    sums = np.concatenate([np.zeros((DIMENSIONS, 1), np.int64), np.cumsum(signs, axis=1)], axis=1)
    words = np.maximum(np.diff(bounds), 1)
    means = (sums[:, bounds[1:]] - sums[:, bounds[:-1]]) / words
    return np.floor((means + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64).T


def copies_apart(places: np.ndarray, ids: pa.Array) -> np.ndarray:
    """Places with 15 more bits from a hash of the id, so that many copies share no single place."""
    mixed = ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.uint64)
    mixed = (mixed + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return places << 15 | (mixed >> np.uint64(49)).astype(np.int64)


def along_curve(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text) partitioned and sorted by their place on the curve.

    A sample of rows tells where partitions begin, ``SAMPLED_ROWS`` for each of the
    session's shuffle partitions, so that every text is read and placed only once more.
    """
    spark = documents.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pickle_by_value(__name__, "ctsentry.llm.batches", "ctsentry.llm.hashing")

    def placed(rows: DataFrame, bounds: np.ndarray, columns: str) -> DataFrame:
        names = [column.split()[0] for column in columns.split(", ")]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher = WordHasher()
            for batch in batches:
                for part in text_slices(batch):
                    ids, texts = part.column("doc_id"), part.column("text")
                    place = copies_apart(
                        hilbert_keys(project(*hasher.words(texts.fill_null("")))), ids)
                    found = {"doc_id": ids, "text": texts, "place": pa.array(place),
                             "part": pa.array(np.searchsorted(bounds, place, "right"), pa.int32())}
                    yield pa.RecordBatch.from_pydict(
                        {name: found[name] for name in names})

        return rows.mapInArrow(run, columns)

    share = min(1.0, SAMPLED_ROWS * partitions / max(1, documents.count()))
    sample = placed(documents.sample(share, seed=1), np.zeros(0, np.int64), "place long")
    places = np.sort(np.array([r["place"] for r in sample.collect()], np.int64))
    bounds = places[np.arange(1, partitions) * len(places) // partitions] if len(places) else places
    return (placed(documents, bounds, "doc_id long, text string, place long, part int")
            .repartitionById(partitions, "part").sortWithinPartitions("place", "doc_id")
            .select("doc_id", "text"))


class Sequences:
    """Fills sequences of one task one after another; each gets an id of its own."""

    def __init__(self, length: int, first_id: int):
        self.length, self.next_id = length, first_id
        self.open: list[tuple] = []
        self.held = 0

    def add(self, doc_id: int | None, tokens: np.ndarray) -> Iterator[tuple]:
        """Rows of all sequences that this document completes."""
        at = 0
        while at < len(tokens):
            part = tokens[at:at + self.length - self.held]
            self.open.append((doc_id, at, part, len(tokens)))
            self.held += len(part)
            at += len(part)
            if self.held == self.length:
                yield from self._close(self.length)

    def finish(self) -> Iterator[tuple]:
        """Rows of what is left, in sequences whose lengths are falling powers of two."""
        while self.held:
            yield from self._close(1 << (self.held.bit_length() - 1))

    def _close(self, length: int) -> Iterator[tuple]:
        offset, rest = 0, []
        for doc_id, start, part, total in self.open:
            taken = part[:length - offset]
            if len(taken):
                yield (doc_id, start, len(taken), taken.tobytes(), total, self.next_id, offset)
                offset += len(taken)
            if len(taken) < len(part):
                rest.append((doc_id, start + len(taken), part[len(taken):], total))
        self.open, self.held = rest, self.held - length
        self.next_id += 1


def pack(documents: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """All tokens of ``documents`` (doc_id, text) in sequences of ``length`` tokens.

    ``tokenizer`` is the content of a tokenizer file; each document ends with
    ``end_id``, so null and empty texts still give one token. One row is one piece
    of a document: where it starts there, its ``tokens`` (little-endian 32-bit
    ids) and where they lie in their sequence. Sequences are full; only what a
    task has left at its end goes into shorter ones, whose lengths are powers of two.
    """
    shared = documents.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_in_worker(shared, "encoder", lambda: WordTokens(shared.value["tokenizer"]))
        sequences = Sequences(length, TaskContext.get().partitionId() << 40)
        schema = pa.schema([(name, pa.binary() if kind == "binary" else pa.int64())
                            for name, kind in (c.split() for c in PIECES.split(", "))])

        def rows(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*found), schema)],
                schema=schema)

        for batch in batches:
            for part in text_slices(batch):
                ids, bounds = encoder.documents(part.column("text").fill_null(""), end_id)
                found = [row for doc_id, begin, end in zip(part.column("doc_id").to_pylist(),
                                                           bounds.tolist(), bounds[1:].tolist())
                         for row in sequences.add(doc_id, ids[begin:end])]
                if found:
                    yield rows(found)
        if last := list(sequences.finish()):
            yield rows(last)

    pickle_by_value("ctsentry.llm.words")
    return along_curve(documents.select("doc_id", "text")).mapInArrow(run, PIECES)
