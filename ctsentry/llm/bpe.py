"""Byte-pair encoding as a streaming transducer, and decoding as a state machine.

What follows a text can change its tokens only so far back. The merge list
alone decides how far, so the encoder computes that distance once and hands on
every token as soon as it starts further back than that from the end of what it
has read. However long a word is, it holds no more than a few such distances of
it. The decoder likewise keeps only the bytes of an unfinished character.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from ctsentry.llm.batches import add_text_columns, text_slices
from ctsentry.llm.words import kept_in_worker
from ctsentry.session import pickle_by_value

#: Words kept with their tokens, twice over: full stores go once their words are not met again.
REMEMBERED_WORDS = 250_000


def read_tokenizer(spark: SparkSession, path: str | None = None) -> str:
    """The tokenizer file's content; ``path`` defaults to ``word_bpe_49k.json`` in TOKENIZER_DIR.

    Tasks get the content from the driver, so executors need no copy of the file.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_letters() -> list[str]:
    """The letter that stands for each byte in token names.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    letters from U+0100 on, in order.
    """
    spare = iter(range(256, 512))
    return [chr(b) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174 else chr(next(spare))
            for b in range(256)]


class MergeList:
    """Tokens and merges of a tokenizer file whose words end in a suffix."""

    def __init__(self, content: str):
        parts = json.loads(content)
        model, suffix = parts["model"], parts["model"]["end_of_word_suffix"]
        if model["type"] != "BPE" or not suffix:
            raise ValueError("the tokenizer must be a BPE model with an end-of-word suffix")
        ids = model["vocab"]
        self.names = {i: name for name, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.names.update({i: name for name, i in self.special.items()})
        letters = byte_letters()
        self.inner = [ids[c] for c in letters]
        self.final = [ids[c + suffix] for c in letters]
        self.lengths = {i: len(name.removesuffix(suffix)) for name, i in ids.items()}
        self.ranks: dict[tuple[int, int], int] = {}
        self.made: list[int] = []
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.ranks[ids[left], ids[right]] = len(self.made)
            self.made.append(ids[left + right])
        of_letter = {c: b for b, c in enumerate(letters)}
        self.bytes = {i: bytes(of_letter[c] for c in name.removesuffix(suffix))
                      + b" " * name.endswith(suffix) for name, i in ids.items()}
        self.bytes.update({i: name.encode() for name, i in self.special.items()})
        self.lookahead = self._lookahead()

    def _lookahead(self) -> int:
        """How many bytes before the end of the input its continuation can reach.

        A continuation changes what lies before it through a chain of merges: the
        first takes its right part from the continuation, and each later one, of
        a higher rank, has a right part that begins with the left part of the one
        before. The left parts of the longest chain add up to the answer.
        """
        made_from = {self.made[rank]: left for (left, _), rank in self.ranks.items()}
        reach: dict[int, int] = {}
        for left, right in sorted(self.ranks, key=self.ranks.get):
            before, start = 0, right
            while start is not None:
                before = max(before, reach.get(start, 0))
                start = made_from.get(start)
            reach[left] = max(reach.get(left, 0), self.lengths[left] + before)
        return max(reach.values(), default=0)


#: Control characters at which ``str.split`` cuts although they are not white space in Unicode.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_BLANKS = re.compile(r"[^\S\x1c-\x1f]+")


def _packed(ids: Iterable[int]) -> bytes:
    ids = list(ids)
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Turns text into token ids like the tokenizer that the file ``content`` describes.

    The library normalises texts and cuts them into words, as it alone knows which
    characters it takes for letters and numbers; the transducer makes the tokens.
    """

    def __init__(self, content: str):
        from tokenizers import Tokenizer

        self.table = MergeList(content)
        library = Tokenizer.from_str(content)
        self.normalise = library.normalizer.normalize_str
        self.cut = library.pre_tokenizer.pre_tokenize_str
        letters = byte_letters()
        self.inner = dict(zip(letters, self.table.inner))
        self.final = dict(zip(letters, self.table.final))
        self.special = re.compile("(" + "|".join(map(re.escape, self.table.special)) + ")")
        self.recent: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        """The token ids of ``text`` as little-endian 32-bit numbers.

        No token reaches over white space, so what stands between is encoded once
        and remembered.
        """
        pieces = self.special.split(text) if self.table.special else [text]
        found: list[bytes] = []
        for place, piece in enumerate(pieces):
            if place % 2:
                found.append(_packed([self.table.special[piece]]))
                continue
            if piece.isascii():
                piece = piece.lower()
            chunks = _BLANKS.split(piece) if _SEPARATORS.search(piece) else piece.split()
            known = list(map(self.recent.get, chunks))
            if None in known:
                known = [self._chunk(c) if ids is None else ids for c, ids in zip(chunks, known)]
            found += known
        return np.frombuffer(b"".join(found), "<u4")

    def _chunk(self, chunk: str) -> bytes:
        """The tokens of what stands between white space."""
        found = self._remembered(chunk)
        if found is None:
            words = self.cut(self.normalise(chunk))
            found = b"".join([self._word(word) for word, _ in words])
            self._remember(chunk, found)
        return found

    def _word(self, word: str) -> bytes:
        """The tokens of a word whose bytes are given as letters."""
        # visible ASCII characters stand for themselves, so such words are chunks as well
        found = self._remembered(word) if word.isascii() else None
        if found is None:
            found = _packed(self.stream(word))
            if word.isascii():
                self._remember(word, found)
        return found

    def _remembered(self, chunk: str) -> bytes | None:
        found = self.recent.get(chunk)
        if found is None and (found := self.earlier.get(chunk)) is not None:
            self._remember(chunk, found)
        return found

    def _remember(self, chunk: str, ids: bytes) -> None:
        if len(chunk) > 64:
            return
        if len(self.recent) >= REMEMBERED_WORDS:
            self.earlier, self.recent = self.recent, {}
        self.recent[chunk] = ids

    def stream(self, letters: Iterable[str]) -> Iterator[int]:
        """The tokens of one word given byte by byte, each as soon as it can no longer change."""
        held: list[int] = []
        last = None
        full = max(2 * self.table.lookahead, 64)
        for letter in letters:
            if last is not None:
                held.append(self.inner[last])
            last = letter
            if len(held) >= full:
                at, stable = 0, len(held) - self.table.lookahead
                for token in self.merge(held):
                    if at >= stable:
                        break
                    yield token
                    at += self.table.lengths[token]
                held = held[at:]
        if last is not None:
            yield from self.merge(held + [self.final[last]])

    def merge(self, tokens: list[int]) -> list[int]:
        """``tokens`` after all merges: always the one of lowest rank, the leftmost first."""
        tokens, rank_of, made = list(tokens), self.table.ranks.get, self.table.made
        none = len(made)
        ranks = [rank_of(pair, none) for pair in zip(tokens, tokens[1:])]
        while ranks:
            best = min(ranks)
            if best == none:
                break
            i = ranks.index(best)
            tokens[i:i + 2] = [made[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of((tokens[i - 1], tokens[i]), none)
            if i < len(ranks):
                ranks[i] = rank_of((tokens[i], tokens[i + 1]), none)
        return tokens


class Decoder:
    """Turns lists of token ids back into texts."""

    def __init__(self, merge_list: MergeList):
        places = range(max(merge_list.names) + 1)
        self.names = pa.array([merge_list.names.get(i) for i in places], pa.string())
        self.bytes = pa.array([merge_list.bytes.get(i) for i in places], pa.binary())

    @staticmethod
    def _joined(ids: pa.ListArray, values: pa.Array, between: str | bytes) -> pa.Array:
        ends = np.cumsum([0, *ids.value_lengths().to_pylist()]).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(ends, values.take(ids.flatten())), between)

    def texts(self, ids: pa.ListArray, together: int = 1 << 16) -> Iterator[str]:
        """Readable texts: a space after each word, broken characters as U+FFFD.

        Bytes are read ``together`` at a time; a character that they leave
        unfinished waits for the next ones.
        """
        for joined in self._joined(ids, self.bytes, b""):
            data, state = joined.as_py(), codecs.getincrementaldecoder("utf-8")("replace")
            yield "".join([state.decode(data[i:i + together])
                           for i in range(0, len(data), together)] + [state.decode(b"", True)])

    def token_names(self, ids: pa.ListArray) -> pa.StringArray:
        """The names of the tokens between spaces: what a tokenizer without a decoder gives."""
        return self._joined(ids, self.names, " ")


def encode_texts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``documents`` with the ``token_ids`` of ``text`` (null and empty: none).

    ``tokenizer`` is the content of a tokenizer file.
    """
    shared = documents.sparkSession.sparkContext.broadcast({"file": tokenizer})

    def start():
        # a Python worker keeps the encoder, and so the words it has met, from task to task
        encoder = kept_in_worker(shared, "encoder", lambda: Encoder(shared.value["file"]))

        def compute(texts: pa.Array) -> list:
            ids = [encoder.encode(t) for t in texts.to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            return [pa.ListArray.from_arrays(ends, np.concatenate(ids).view(np.int32))]

        return compute

    pickle_by_value(__name__, "ctsentry.llm.words")
    return add_text_columns(documents, StructType([
        StructField("token_ids", ArrayType(IntegerType()))]), start)


def decode_tokens(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with ``token_names`` and ``decoded_text`` in place of ``token_ids``."""
    shared = encoded.sparkSession.sparkContext.broadcast({"file": tokenizer})
    kept = [f for f in encoded.schema.fields if f.name != "token_ids"]
    out = StructType(kept + [StructField("token_names", StringType()),
                             StructField("decoded_text", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = kept_in_worker(shared, "decoder",
                                 lambda: Decoder(MergeList(shared.value["file"])))
        for batch in batches:
            for part in text_slices(batch, "token_ids"):
                ids = part.column("token_ids")
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(f.name) for f in kept], decoder.token_names(ids),
                     pa.array(decoder.texts(ids), pa.string())], names=out.names)

    pickle_by_value(__name__, "ctsentry.llm.batches", "ctsentry.llm.words")
    ids = F.coalesce("token_ids", F.array().cast("array<int>")).alias("token_ids")
    return encoded.select(*[f"`{f.name}`" for f in kept], ids).mapInArrow(run, out)
