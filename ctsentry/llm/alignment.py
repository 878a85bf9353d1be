"""Aligning the tokens of two tokenizers over the same texts.

Both libraries tell which characters a token covers. Where a token holds only part
of a character, or one of the bytes that stand for a rare one, its decoded bytes tell
the exact place. No token of either kind reaches from a word over the space after it,
so every distinct word with the space before it is aligned once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField,
                               StructType)

from ctsentry.llm.batches import add_text_columns
from ctsentry.llm.bpe import byte_letters
from ctsentry.llm.words import REMEMBERED_CHARACTERS, Remembered, kept_in_worker, spread
from ctsentry.session import pickle_by_value, scratch_path

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
ALIGNED = StructType([*[StructField(c, LongType()) for c in COUNTS],
                      StructField("groups", StringType()),
                      StructField("pairs", ArrayType(LongType())),
                      StructField("uses", ArrayType(IntegerType()))])
#: Bits of a token id in a pair.
ID_BITS = 20
#: Words encoded in one call; the libraries take longer for each word of a long text.
TOGETHER = 500
#: Documents that look up the counts of their pairs together.
BLOCK_DOCUMENTS = 4096

#: Where a single space before a word begins.
_CUT = re.compile(r"(?<=[^ ])(?= \S)")


def read_tokenizers(spark: SparkSession, first: str | None = None,
                    second: str | None = None) -> tuple[str, bytes]:
    """A byte-level BPE file of the tokenizers library and a sentencepiece model.

    The paths default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in TOKENIZER_DIR.
    """
    first = first or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    second = second or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def content(path: str) -> bytes:
        if "://" in path:
            return bytes(spark.read.format("binaryFile").load(path).first()["content"])
        with open(path, "rb") as file:
            return file.read()

    return content(first).decode(), content(second)


def byte_ends(starts: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where each token ends, in bytes.

    The libraries' spans, ``starts`` to ``ends``, cover whole characters. They hold where a
    token's own ``sizes`` fill them; the others lie within a character or stand for one
    of its bytes, and end where their bytes do.
    """
    return np.where(ends - starts == sizes, ends, np.cumsum(sizes))


class Aligner:
    """Aligned tokens of texts; remembers every word it has met.

    A word has codes and links. A code is an id times four plus what follows it in the
    written groups: 0 and 1 for a comma and a bar after a token of the first kind,
    2 and 3 for a comma and a semicolon after one of the second. A word whose bytes a
    tokenizer does not give back has the single code -1.
    """

    def __init__(self, first: str, second: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(first)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = SentencePieceProcessor(model_proto=second)
        letters = {letter: bytes([byte]) for byte, letter in enumerate(byte_letters())}
        self.a_bytes = [b"".join(letters.get(c, c.encode()) for c in self.a.id_to_token(i))
                        for i in range(self.a.get_vocab_size())]
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search("[^▁]▁", name) for name in names):
            raise ValueError("the sentencepiece model has pieces that reach over a space")
        self.b_bytes = [bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else
                        name.replace("▁", " ").encode() for i, name in enumerate(names)]
        self.a_sizes, self.b_sizes = (np.fromiter(map(len, b), np.int64, len(b))
                                      for b in (self.a_bytes, self.b_bytes))
        self.written = pa.array([f"{i}{sign}" for i in range(max(len(self.a_bytes), len(names)))
                                 for sign in ",|,;"])
        self.words = Remembered(self._align, np.int32, np.int64, limit=REMEMBERED_CHARACTERS // 2)

    def _align(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Codes and links of ``words``, encoded together where that is the same."""
        if len(words) > TOGETHER:
            parts = [self._align(words[i:i + TOGETHER]) for i in range(0, len(words), TOGETHER)]
            return [tuple(map(np.concatenate, zip(*column))) for column in zip(*parts)]
        alone = [word[-1] == " " or "▁" in word for word in words]
        together = self._stretch([w for w, a in zip(words, alone) if not a])
        if together is None:
            alone, together = [True] * len(words), self._stretch([])
        columns = []
        single = [self._stretch([w]) or [(np.array([-1]), np.array([1])),
                                         (np.zeros(0, np.int64), np.zeros(1, np.int64))]
                  for w, a in zip(words, alone) if a]
        alone = np.array(alone, bool)
        for kind, (values, sizes) in enumerate(together):
            every = np.zeros(len(words), np.int64)
            every[~alone] = sizes
            at = np.repeat(np.cumsum(every)[alone], [len(s[kind][0]) for s in single])
            every[alone] = [len(s[kind][0]) for s in single]
            columns.append((np.insert(values, at, np.concatenate(
                [np.zeros(0, np.int64), *[s[kind][0] for s in single]])), every))
        return columns

    def _stretch(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray]] | None:
        """Codes and links of words that follow one another; None if the bytes do not come back."""
        if not words:
            return [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * 2
        text = "".join(words)
        data = text.encode()
        first = self.a.encode(text, add_special_tokens=False)
        # this tokenizer puts the space at the start there itself
        second = self.b.encode(text[1:], return_type="proto").pieces
        a, b = np.array(first.ids), np.array([piece.id for piece in second], np.int64)
        if b"".join([self.a_bytes[i] for i in a]) != data or \
                b"".join([self.b_bytes[i] for i in b]) != data:
            return None
        raw = np.frombuffer(data, np.uint8)
        places = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))
        spans = places[np.array(first.offsets)]
        a_ends = byte_ends(spans[:, 0], spans[:, 1], self.a_sizes[a])
        starts = np.array([piece.begin for piece in second]) + 1
        starts[0] = 0
        b_ends = byte_ends(starts, np.array([piece.end for piece in second]) + 1, self.b_sizes[b])

        low = np.searchsorted(b_ends, a_ends - self.a_sizes[a], "right")
        counts = np.searchsorted(b_ends, a_ends, "left") - low + 1
        links = np.repeat(a, counts) << ID_BITS | b[spread(low, counts)]

        both = a_ends[b_ends[np.searchsorted(b_ends, a_ends)] == a_ends]
        group = np.concatenate([np.searchsorted(both, a_ends) * 2,
                                np.searchsorted(both, b_ends) * 2 + 1])
        order = np.argsort(group, kind="stable")
        group = group[order]
        last = np.append(group[1:] != group[:-1], True)
        codes = np.concatenate([a, b])[order] * 4 + group % 2 * 2 + last

        ends = np.cumsum([len(word.encode()) for word in words])
        a_word = np.searchsorted(ends, a_ends)
        return [(codes, np.bincount(np.searchsorted(ends, both[group // 2]), minlength=len(words))),
                (links, np.bincount(np.repeat(a_word, counts), minlength=len(words)))]

    def align(self, texts: pa.Array) -> list:
        """One array for each column of ``ALIGNED``."""
        parts = [_CUT.split(" " + text) if text else [] for text in texts.to_pylist()]
        number = len(parts)
        owner = np.repeat(np.arange(number), list(map(len, parts)))
        rows = self.words.rows(pa.array([word for part in parts for word in part], pa.string()))
        codes, n_codes = self.words.columns[0].gather(rows)
        code_owner = np.repeat(owner, n_codes)
        bad = np.bincount(code_owner[codes < 0], minlength=number) > 0
        good = ~bad[code_owner]
        codes, code_owner = codes[good], code_owner[good]
        sign = codes & 3
        counts = [np.bincount(code_owner[which], minlength=number)
                  for which in (sign < 2, sign > 1, sign == 3)]
        bounds = np.searchsorted(code_owner, np.arange(number + 1)).astype(np.int32)
        groups = pc.binary_join(pa.ListArray.from_arrays(bounds, self.written.take(codes)), "")

        links, n_links = self.words.columns[1].gather(rows)
        owner = np.repeat(owner, n_links)
        links, owner = links[~bad[owner]], owner[~bad[owner]]
        counts.append(np.bincount(owner, minlength=number))
        keys = np.sort(owner << 2 * ID_BITS | links)
        at = np.flatnonzero(np.diff(keys, prepend=-1))
        pairs = keys[at]
        ends = np.searchsorted(pairs, np.arange(number + 1) << 2 * ID_BITS).astype(np.int32)
        pairs &= (1 << 2 * ID_BITS) - 1
        return [*counts, pc.utf8_rtrim(groups, ";"), pa.ListArray.from_arrays(ends, pairs),
                pa.ListArray.from_arrays(ends, np.diff(at, append=len(keys)).astype(np.int32))]


def align_tokens(documents: DataFrame, first: str, second: bytes) -> DataFrame:
    """``documents`` with their ``text`` aligned between two tokenizers.

    ``first`` is the content of a byte-level BPE file of the tokenizers library, which
    reads a space before the text, and ``second`` that of a sentencepiece model, which
    puts that space there itself. Special tokens in texts are plain text. Added are
    the numbers of tokens (``n_a``, ``n_b``), groups and links; ``groups`` as
    ``a1,a2|b1;a3|b2,b3``; and the distinct linked ``pairs`` (first id times 2**20 plus
    second id) with their ``uses``. Null and empty texts, and those whose bytes either
    tokenizer does not give back, have no tokens. Columns of these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast({"first": first, "second": second})

    def start():
        return kept_in_worker(shared, "aligner", lambda: Aligner(
            shared.value["first"], shared.value["second"])).align

    pickle_by_value(__name__, "ctsentry.llm.words", "ctsentry.llm.bpe")
    return add_text_columns(documents, ALIGNED, start)


def rate_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with how usual its links are, in place of ``pairs`` and ``uses``.

    A pair's count is the number of rows that hold it. ``n_best`` counts the links
    whose count is the highest of their first token, ties included; ``count_sum`` adds up
    the counts of all links. Null ``pairs`` count as none.

    Rows look up their pairs in blocks. So each pair is joined once for a block, not
    for every row, and no task holds the counts of all pairs.
    """
    spark = aligned.sparkSession
    path = scratch_path(spark, "aligned")
    kept = [f for f in aligned.schema.fields if f.name not in ("pairs", "uses")]
    (aligned.select(F.struct(*[F.col(f"`{f.name}`") for f in kept]).alias("row"), "pairs", "uses",
                    F.floor(F.monotonically_increasing_id() / BLOCK_DOCUMENTS).alias("block"))
            .write.parquet(path))
    in_block = (spark.read.parquet(path).select("block", F.explode("pairs").alias("pair"))
                     .groupBy("block", "pair").count())
    total = in_block.groupBy("pair").agg(F.sum("count").alias("total"))
    best = total.groupBy(F.shiftright("pair", ID_BITS).alias("a")).agg(F.max("total").alias("best"))
    rated = (total.join(best, F.shiftright("pair", ID_BITS) == F.col("a"))
                  .select("pair", "total", (F.col("total") == F.col("best")).alias("is_best")))
    looked_up = in_block.select("block", "pair").join(rated, "pair")
    out = StructType([StructField("row", StructType(kept)), StructField("n_best", LongType()),
                      StructField("count_sum", LongType())])

    def rate(rows: pa.Table, pairs: pa.Table) -> pa.Table:
        pairs = pairs.sort_by("pair")
        known, total, is_best = (pairs.column(c).to_numpy() for c in ("pair", "total", "is_best"))
        batch = rows.combine_chunks()
        lists = batch.column("pairs").combine_chunks()
        owner = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy())
        uses = batch.column("uses").combine_chunks().flatten().to_numpy()
        at = np.searchsorted(known, lists.flatten().to_numpy())
        n_best, count_sum = np.zeros((2, len(lists)), np.int64)
        np.add.at(n_best, owner, uses * is_best[at])
        np.add.at(count_sum, owner, uses * total[at])
        return pa.table([batch.column("row"), n_best, count_sum], names=out.names)

    pickle_by_value(__name__)
    stored = spark.read.parquet(path).groupBy("block")
    return (stored.cogroup(looked_up.groupBy("block")).applyInArrow(rate, out)
                  .select("row.*", "n_best", "count_sum"))
