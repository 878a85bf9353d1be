"""Packing whole documents into as few training sequences as possible.

Only the lengths matter for how documents fit together, and there are no more
lengths than a sequence has tokens. So the packing is worked out on counts of
documents by length: first every set of documents that some best packing must
hold is fixed (S. Martello, P. Toth, Knapsack Problems, 1990, section 8.5), then
the rest goes by best fit, longest documents first. The documents themselves are
only numbered within their length and never gathered anywhere.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ctsentry.llm.batches import text_slices
from ctsentry.llm.words import WordTokens, kept_in_worker
from ctsentry.session import pickle_by_value, scratch_path

PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                    ("length", pa.int64()), ("tokens", pa.binary()), ("task", pa.int32()),
                    ("nth", pa.int64())])


class Plan:
    """Where documents go, by their length and their number among those of that length.

    A slot says: of the documents of one length, those numbered from ``first`` on
    go, ``together`` at a time, into the sequences from ``sequence`` on, at ``offset``.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = {size: n for size, n in counts.items() if n}
        self.sizes = sorted(self.left)
        self.placed: dict[int, int] = defaultdict(int)
        self.slots: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0
        self.fixed = 0
        self.reduce()
        self.best_fit()

    def _place(self, size: int, together: int, sequence: int, sequences: int, offset: int) -> None:
        self.slots.append((size, self.placed[size], together, sequence, offset))
        self.placed[size] += together * sequences
        self.left[size] -= together * sequences
        if not self.left[size]:
            del self.left[size]
            del self.sizes[bisect_left(self.sizes, size)]

    def reduce(self) -> None:
        """Fix sets of documents as long as one dominates every other way to fill a sequence."""
        changed = True
        while changed:
            changed = False
            for size in reversed(list(self.sizes)):
                while size in self.left and (chosen := self.dominating(size)):
                    members = Counter(chosen)
                    times = min(self.left[s] // n for s, n in members.items())
                    offset = 0
                    for member, n in members.items():
                        self._place(member, n, self.sequences, times, offset)
                        offset += member * n
                    self.sequences += times
                    self.fixed += times
                    changed = True

    def _smallest(self, without: int, above: int = 0) -> list[int]:
        """The three smallest lengths over ``above``, repeats included, less one ``without``."""
        found: list[int] = []
        for size in self.sizes[bisect_right(self.sizes, above):][:4]:
            found += [size] * min(3, self.left[size] - (size == without))
        return found[:3]

    def _largest(self, room: int, taken: list[int]) -> int | None:
        """The greatest length within ``room`` that is left besides ``taken``."""
        for at in range(bisect_right(self.sizes, room) - 1, -1, -1):
            if self.left[self.sizes[at]] > taken.count(self.sizes[at]):
                return self.sizes[at]
        return None

    def _best_pair(self, room: int, size: int) -> int:
        """The greatest sum within ``room`` of two documents besides one of ``size``."""
        best = 0
        for one in self.sizes[:bisect_right(self.sizes, room)]:
            if self.left[one] > (one == size):
                other = self._largest(room - one, [size, one])
                best = max(best, one + other if other else 0)
        return best

    def dominating(self, size: int) -> list[int] | None:
        """A set with ``size`` that is as good as any other set with it, if one is known.

        A set is as good as another if the other's documents, in groups, fit into
        the places of its own.
        """
        room = self.capacity - size
        partner = self._largest(room, [size])
        if partner is None:
            return [size]
        small = self._smallest(size)
        if partner == room or len(small) < 2 or small[0] + small[1] > room:
            return [size, partner]
        if len(small) == 3 and sum(small) <= room:
            return None
        if partner >= self._best_pair(room, size):
            return [size, partner]
        third = self._largest(room - partner, [size, partner])
        if third is not None:
            over = self._smallest(size, third)
            if len(over) < 2 or over[0] + over[1] > room:
                return [size, partner, third]
        return None

    def best_fit(self) -> None:
        """Each document, longest first, into the open sequence with the least room that takes it.

        Sequences with the same room and neighbouring numbers are handled as one run.
        A sequence that took documents of one length has under half its room left
        after it, so the number of slots depends on the capacity alone.
        """
        runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
        rooms: list[int] = []

        def leave(room: int, first: int, count: int) -> None:
            if room and count:
                if not runs[room]:
                    insort(rooms, room)
                runs[room].append((first, count))

        for size in reversed(list(self.sizes)):
            while n := self.left.get(size, 0):
                at = bisect_left(rooms, size)
                if at < len(rooms):
                    room = rooms[at]
                    first, count = runs[room].pop()
                    if not runs[room]:
                        del rooms[at]
                else:
                    room, first = self.capacity, self.sequences
                    count = -(-n // (room // size))
                    self.sequences += count
                together = room // size
                full = min(count, n // together)
                if full:
                    self._place(size, together, first, full, self.capacity - room)
                    leave(room - together * size, first, full)
                if full < count and (rest := n - full * together):
                    self._place(size, rest, first + full, 1, self.capacity - room)
                    leave(room - rest * size, first + full, 1)
                    full += 1
                leave(room, first + full, count - full)

    def arrays(self) -> np.ndarray:
        """All slots, by length and first number."""
        return np.array(sorted(self.slots), np.int64).reshape(-1, 5).T


def cut(documents: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """The pieces of all documents: one each, or full ones and a rest for documents over ``capacity``.

    ``nth`` numbers a task's pieces of the same length.
    """
    shared = documents.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_in_worker(shared, "encoder", lambda: WordTokens(shared.value["tokenizer"]))
        task = TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        for batch in batches:
            for part in text_slices(batch):
                ids, bounds = encoder.documents(part.column("text").fill_null(""), end_id)
                rows = []
                for doc_id, begin, end in zip(part.column("doc_id").to_pylist(), bounds.tolist(),
                                              bounds[1:].tolist()):
                    for piece, start in enumerate(range(begin, end, capacity)):
                        taken = ids[start:min(end, start + capacity)]
                        rows.append((doc_id, piece, start - begin, len(taken), taken.tobytes(),
                                     task, seen[len(taken)]))
                        seen[len(taken)] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, field.type) for column, field in zip(zip(*rows), PIECES)],
                    schema=PIECES)

    pickle_by_value(__name__, "ctsentry.llm.batches", "ctsentry.llm.words")
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, tokens binary, task int, nth long")


def pack_best_fit(documents: DataFrame, tokenizer: str, capacity: int = 4096,
                  end_id: int = 1) -> DataFrame:
    """All tokens of ``documents`` (doc_id, text) in few sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the content of a tokenizers file; each document ends with
    ``end_id``, so null and empty texts give one token. Repeated rows are packed each
    on their own, and other columns are left out. Only documents over ``capacity``
    tokens are cut. One row is one piece: its place in the document (``piece``,
    ``start``), its ``tokens`` (little-endian 32-bit ids) and where they lie
    (``sequence_id``, ``offset``). An empty table gives no rows.

    The pieces are written to the session's shared scratch folder once; what the
    application's own process learns of them is how many there are of each length.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "pieces")
    cut(documents, tokenizer, capacity, end_id).write.parquet(f"{path}/pieces")
    pieces = spark.read.parquet(f"{path}/pieces")
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(
        Window.unboundedPreceding, -1)
    (pieces.groupBy("task", "length").count()
           .select("task", "length", "count",
                   F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
           .write.parquet(f"{path}/numbers"))
    # written first, so that Spark knows the size and chooses the join by it
    numbers = spark.read.parquet(f"{path}/numbers")
    plan = Plan({r["length"]: r["n"] for r in
                 numbers.groupBy("length").agg(F.sum("count").alias("n")).collect()}, capacity)
    shared = spark.sparkContext.broadcast(plan.arrays())

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sizes, firsts, together, sequences, offsets = shared.value
        length, number = length.to_numpy(), number.to_numpy()
        slot = np.searchsorted(sizes << 44 | firsts, length << 44 | number, side="right") - 1
        sequence, nth = np.divmod(number - firsts[slot], together[slot])
        return pd.DataFrame({"sequence_id": sequences[slot] + sequence,
                             "offset": offsets[slot] + nth * length})

    return (pieces.join(numbers.drop("count"), ["task", "length"])
                  .withColumn("_at", place("length", F.col("first") + F.col("nth")))
                  .select("doc_id", "piece", "start", "length", "tokens", "_at.sequence_id",
                          "_at.offset"))
