"""Token ids of many texts at once, each distinct word encoded by the library only once.

Texts repeat their words, so the tokenizer sees every distinct stretch between
white space once; the ids of whole texts are then gathered with array operations.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

#: Characters of distinct strings that a store keeps before it starts anew.
REMEMBERED_CHARACTERS = 16 << 20
#: Words encoded in one text; the library takes longer for each word of a long one.
TOGETHER = 500


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places ``start .. start + count - 1`` of every pair, one after another."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


def kept_in_worker(shared: Broadcast, name: str, make: Callable[[], object]):
    """What ``make`` returned in this Python worker's first task with the broadcast dictionary."""
    if name not in shared.value:
        shared.value[name] = make()
    return shared.value[name]


class Ragged:
    """Numbered rows of values, one after another in a growing array."""

    def __init__(self, dtype):
        self.values, self.starts = np.zeros(1 << 16, dtype), np.zeros(1, np.int64)

    def add(self, values: np.ndarray, sizes: np.ndarray) -> None:
        used, end = self.starts[-1], self.starts[-1] + len(values)
        if end > len(self.values):
            self.values = np.concatenate([self.values, np.zeros(end, self.values.dtype)])
        self.values[used:end] = values
        self.starts = np.concatenate([self.starts, used + np.cumsum(sizes)])

    def gather(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of all ``rows`` one after another, and how many each of them has."""
        counts = self.starts[rows + 1] - self.starts[rows]
        return self.values[spread(self.starts[rows], counts)], counts


class Remembered:
    """Values that belong to strings, computed once for each distinct string.

    ``compute`` gets new strings and returns values and their numbers by string, for
    each of the ``kinds`` of values.
    """

    def __init__(self, compute: Callable[[list[str]], list[tuple[np.ndarray, np.ndarray]]],
                 *kinds, limit: int = REMEMBERED_CHARACTERS):
        self.compute, self.kinds, self.limit = compute, kinds, limit
        self._clear()

    def _clear(self) -> None:
        self.places: dict[str, int] = {}
        self.characters = 0
        self.columns = [Ragged(kind) for kind in self.kinds]

    def rows(self, strings: pa.Array) -> np.ndarray:
        """The number of each string in all columns; good until the next call."""
        coded = strings.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if self.characters > self.limit:
            self._clear()
        if new := [s for s in distinct if s not in self.places]:
            for column, (values, sizes) in zip(self.columns, self.compute(new)):
                column.add(values, sizes)
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            self.characters += sum(map(len, new))
        found = np.fromiter(map(self.places.__getitem__, distinct), np.int64, len(distinct))
        return found[np.asarray(coded.indices)] if len(distinct) else found


class WordTokens:
    """Token ids as a tokenizers file gives them without special tokens around the text.

    Only for tokenizers that drop white space and cut between letters and punctuation,
    so that no token reaches over either and words can be told apart there.
    """

    #: Stands between words that are encoded together.
    BETWEEN = "\x01"

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        between = self._ids(self.BETWEEN)
        if len(between) != 1 or self._ids(f"a {self.BETWEEN} b") != [
                *self._ids("a"), *between, *self._ids("b")]:
            raise ValueError("the tokenizer's tokens depend on white space")
        self.between = between[0]
        if self._ids("ab.c") != [*self._ids("ab"), *self._ids(".c")]:
            raise ValueError("the tokenizer's tokens reach from letters over punctuation")
        self.lowers = self._ids("Ab aB AB") == self._ids("ab ab ab")
        self.words = Remembered(self._encode, np.uint32)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        plain = [word if self.BETWEEN not in word else "" for word in words]
        between = f" {self.BETWEEN} "
        found = self.tokenizer.encode_batch_fast(
            [between.join([*plain[i:i + TOGETHER], ""]) for i in range(0, len(words), TOGETHER)],
            add_special_tokens=False)
        ids = np.concatenate([np.array(part.ids, np.uint32) for part in found])
        ends = np.flatnonzero(ids == self.between)
        sizes = np.diff(ends, prepend=-1) - 1
        ids = np.delete(ids, ends)
        for at in [i for i, word in enumerate(words) if self.BETWEEN in word]:
            alone = self._ids(words[at])
            ids = np.insert(ids, sizes[:at].sum(), alone)
            sizes[at] = len(alone)
        return [(ids, sizes)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, bounds)``: text ``i`` has the ids ``bounds[i]:bounds[i + 1]``."""
        lowered = pc.ascii_lower(texts) if self.lowers else texts
        words = pc.ascii_split_whitespace(
            pc.replace_substring_regex(lowered, "([A-Za-z])([.,;:!?])", r"\1 \2"))
        rows = self.words.rows(words.flatten())
        ids, counts = self.words.columns[0].gather(rows)
        ends = np.concatenate([[0], np.cumsum(counts)])
        sizes = np.asarray(pc.list_value_length(words), np.int64)
        return ids, ends[np.concatenate([[0], np.cumsum(sizes)])]

    def documents(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``, with ``end_id`` after every text."""
        ids, bounds = self.encode(texts)
        return np.insert(ids, bounds[1:], np.uint32(end_id)), bounds + np.arange(len(bounds))
