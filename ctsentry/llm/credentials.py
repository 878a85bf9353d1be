"""Secrets in texts: known forms, and strings that a tokenizer finds random.

A tokenizer's vocabulary holds what people write, so words and names take few
tokens while random strings take about one for every two characters. Strings
with few characters for each token are reported, unless they are digests or
identifiers of a known form. Names of one case take a stricter ratio, since rare
and invented words take more tokens than usual ones.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (ArrayType, IntegerType, StringType, StructField, StructType)

from ctsentry.llm.batches import add_text_columns
from ctsentry.session import pickle_by_value

KINDS = ["assign", "access", "hex", "random"]
SPANS = ArrayType(StructType([StructField("kind", StringType()),
                              StructField("start", IntegerType()),
                              StructField("end", IntegerType())]))

_ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: Digests of the usual lengths, UUIDs, times and numbers.
_KNOWN = re.compile(r"""
    (?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}
      |[0-9a-fA-F]{128})
    |[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}
    |[0-9]{4}-?[0-9]{2}-?[0-9]{2}T[0-9-]+Z?
    |[0-9+/_=-]+""", re.VERBOSE)
#: Words of one case and short numbers in any joined form.
_NAME = re.compile(r"(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|(?<![0-9])[0-9]{1,4}(?![0-9])|[-+/_=])++")
_LETTERS = re.compile(r"[A-Za-z]+")
#: What separators join: UUIDs stay whole.
_PART = re.compile(r"(?<![0-9A-Za-z])[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
                   r"(?![0-9A-Za-z])|[A-Za-z0-9]+")
#: Characters that a random string has at least.
LEAST_LENGTH = 16

#: The split pattern that belongs to the rank files.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_ranks(spark: SparkSession, path: str | None = None) -> dict[bytes, int]:
    """A tiktoken rank file; ``path`` defaults to ``byte_bpe_50k.tiktoken`` in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    if "://" in path:
        lines = spark.read.text(path, wholetext=True).first()[0].splitlines()
    else:
        with open(path, encoding="ascii") as file:
            lines = file.read().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)}


class Covered:
    """The places that sorted spans cover, to look up in logarithmic time."""

    def __init__(self, spans: list[tuple[int, int, int]]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, _, end in spans:
            if self.ends and start <= self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def touches(self, start: int, end: int) -> bool:
        at = bisect_left(self.starts, end) - 1
        return at >= 0 and self.ends[at] > start


class SecretScanner:
    """Finds secrets as ``(start, kind, end)`` in code points, ``kind`` as a place in ``KINDS``."""

    def __init__(self, ranks: dict[bytes, int], least_ratio: float = 1.9,
                 least_name_ratio: float = 1.7, least_joined_ratio: float = 1.5):
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens={})
        self.least_ratio = least_ratio
        self.least_name_ratio = least_name_ratio
        self.least_joined_ratio = least_joined_ratio

    def known_forms(self, text: str) -> Iterator[tuple[int, int, int]]:
        if ":" in text or "=" in text:
            for m in _ASSIGN.finditer(text):
                if m.end(2) - m.start(2) >= 12:
                    yield m.start(), 0, m.end()
        if "AKIA" in text:
            for m in _ACCESS.finditer(text):
                if m.end() - m.start() >= 18:
                    yield m.start(), 1, m.end()
        for m in _HEX.finditer(text):
            yield m.start(), 2, m.end()

    def is_random(self, value: str) -> bool:
        """Whether ``value`` takes so many tokens that nobody can have written it."""
        if _KNOWN.fullmatch(value):
            return False
        if _NAME.fullmatch(value):
            # numbers and separators take a token each, however readable the name
            words = _LETTERS.findall(value)
            least = self.least_name_ratio if value.isalnum() else self.least_joined_ratio
            return sum(map(len, words)) < least * sum(
                len(self.encoding.encode_ordinary(word)) for word in words)
        return len(value) < self.least_ratio * len(self.encoding.encode_ordinary(value))

    def random_parts(self, text: str, start: int, end: int,
                     known: Covered) -> Iterator[tuple[int, int]]:
        """Random stretches of a joined string: neighbouring parts that are not readable.

        Parts that overlap a known form end a stretch, as readable ones do.
        """
        first = last = start
        for m in [*_PART.finditer(text, start, end), None]:
            if m and not known.touches(*m.span()) and (
                    not _KNOWN.fullmatch(m[0]) and len(m[0]) < self.least_ratio * len(
                        self.encoding.encode_ordinary(m[0]))):
                first, last = first if last > first else m.start(), m.end()
                continue
            if last - first >= LEAST_LENGTH and self.is_random(text[first:last]):
                yield first, last
            first = last

    def scan(self, text: str) -> list[tuple[int, int, int]]:
        found = sorted(self.known_forms(text))
        known = Covered(found)
        extra = []
        for m in _CANDIDATE.finditer(text):
            if not known.touches(*m.span()) and self.is_random(m.group()):
                extra.append((m.start(), 3, m.end()))
            else:
                extra += [(a, 3, b) for a, b in self.random_parts(text, *m.span(), known)]
        return sorted(found + extra) if extra else found


def find_secrets(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``documents`` with ``secrets``: the kind, start and end (exclusive) of each, in order.

    Kinds are assigned credentials, access keys, hexadecimal strings and random
    strings outside these. Positions count code points. Null and empty texts hold none.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                ("end", pa.int32())]))

    def start():
        scanner = SecretScanner(shared.value)
        return lambda texts: [pa.array(
            [[{"kind": KINDS[kind], "start": a, "end": b} for a, kind, b in scanner.scan(t)]
             for t in texts.to_pylist()], arrow)]

    pickle_by_value(__name__)
    return add_text_columns(documents, StructType([StructField("secrets", SPANS)]), start)
