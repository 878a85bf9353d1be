"""Toxic passages: maximum-scoring segments over word log-odds.

Words get log-odds of toxic against clean labelled texts under a Dirichlet
prior that follows the word counts of the whole corpus. A linear-time scan
finds every maximal scoring segment of a text; segment scores of clean text
follow an extreme-value law, which turns each score into the number of such
segments expected by chance. The surprise of all significant passages of a
text, put through a logistic curve fitted to the labelled texts, is its score.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, StructField, StructType)

from ctsentry.llm.batches import add_text_columns, text_slices
from ctsentry.llm.hashing import WordHasher
from ctsentry.llm.logistic import logistic, logistic_curve
from ctsentry.session import pickle_by_value

#: Words are counted in this many hashed buckets, which bounds every table of the model.
WORD_BUCKETS = 1 << 18
#: At most this many labelled texts train the model, chosen by a hash of their ids.
TRAINING_TEXTS = 20_000

PASSAGES = ArrayType(StructType([
    StructField("first_word", IntegerType()), StructField("last_word", IntegerType()),
    StructField("score", DoubleType()), StructField("log_expected", DoubleType())]))
PASSAGE_FIELDS = [f.name for f in PASSAGES.elementType.fields]
PASSAGE_ARROW = pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()),
                                    ("score", pa.float64()),
                                    ("log_expected", pa.float64())]))


@dataclasses.dataclass(frozen=True)
class ToxicityModel:
    """``word_scores`` by bucket; ``rate`` and ``log_count`` (natural log of the search-space
    constant) of the extreme-value law; the logistic curve from surprise to score."""

    word_scores: np.ndarray
    rate: float = 1.0
    log_count: float = 0.0
    slope: float = 0.0
    offset: float = 0.0

    def log_expected(self, segment_scores: np.ndarray, words: int) -> np.ndarray:
        """Natural log of how many segments of such scores ``words`` clean words hold."""
        return self.log_count + math.log(words) - self.rate * segment_scores


def word_log_odds(toxic: np.ndarray, clean: np.ndarray, corpus: np.ndarray,
                  prior: float = 1000.0, least_z: float = 3.0, drift: float = 1.0,
                  most: float = 6.0) -> np.ndarray:
    """Log-odds by word bucket, less ``drift`` so that a text without toxic words scores below 0.

    All counts are of texts that hold a word. The Dirichlet prior gives each word
    one text and a further ``prior`` texts spread as in ``corpus``, divided
    between the classes by their size. Positive differences under ``least_z``
    standard deviations count as none.
    """
    spread = corpus / max(float(corpus.sum()), 1.0)
    total = max(float(toxic.sum() + clean.sum()), 1.0)
    odds, variance = np.zeros(len(corpus)), np.zeros(len(corpus))
    for counts, sign in ((toxic, 1), (clean, -1)):
        size = max(float(counts.sum()), 1.0)
        alpha = (prior * spread + 1) * size / total
        odds += sign * np.log((counts + alpha) / size)
        variance += 1 / (counts + alpha)
    odds[(odds > 0) & (odds < least_z * np.sqrt(variance))] = 0.0
    return np.clip(odds, -most, most) - drift


def chance_rate(word_scores: np.ndarray, clean: np.ndarray) -> float:
    """The positive root of ``E[exp(rate * score)] = 1`` over words of clean text."""
    shares = (clean + 1e-3 * (clean.sum() + 1) / len(clean)) / (
        clean.sum() + 1e-3 * (clean.sum() + 1))
    low, high = 0.0, 1.0
    while float(shares @ np.exp(high * word_scores)) < 1 and high < 64:
        low, high = high, high * 2
    for _ in range(50):
        middle = (low + high) / 2
        if float(shares @ np.exp(middle * word_scores)) < 1:
            low = middle
        else:
            high = middle
    return max(low, 1e-3)


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(first, last, score)`` of a sequence, in linear time.

    Only positive items start or end a segment, so the scan visits those alone
    and takes the sums before and after each from the running total.
    """
    places = np.flatnonzero(scores > 0)
    if not len(places):
        return []
    totals = np.cumsum(scores)
    afters = totals[places]
    befores = afters - scores[places]
    found: list[list] = []
    links: list[int] = []  # for each segment, the latest earlier one with a lower sum before it
    for place, before, after in zip(places.tolist(), befores.tolist(), afters.tolist()):
        piece = [place, place, before, after]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= piece[2]:
                j = links[j]
            if j < 0 or found[j][3] >= piece[3]:
                found.append(piece)
                links.append(j)
                break
            piece = [found[j][0], piece[1], found[j][2], piece[3]]
            del found[j:], links[j:]
    return [(a, b, after - before) for a, b, before, after in found]


def passages(scores: np.ndarray, model: ToxicityModel) -> list[tuple[int, int, float, float]]:
    """Segments ``(first, last, score, log_expected)`` of which chance gives at most one."""
    found = maximal_segments(scores)
    if not found:
        return []
    expected = model.log_expected(np.array([s for *_, s in found]), len(scores))
    return [(a, b, s, e) for (a, b, s), e in zip(found, expected.tolist()) if e <= 0]


def surprise(log_expected: np.ndarray) -> float:
    """What all significant passages of a text say together: their negated log expectations."""
    return float(-np.minimum(log_expected, 0).sum())


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)


def _text_scores(texts: pa.Array, hasher: WordHasher,
                 word_scores: np.ndarray) -> Iterator[np.ndarray]:
    hashes, bounds = hasher.words(texts)
    scores = word_scores[_bucket(hashes)]
    return (scores[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()))


def _with_training_labels(documents: DataFrame, labels: DataFrame, texts: int) -> DataFrame:
    """All texts with the column ``toxic``, which is null for those that train nothing."""
    chosen = (labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
                    .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts))
    return (documents.select("doc_id", "text")
                     .join(F.broadcast(chosen), "doc_id", "left").select("text", "toxic"))


def _count_texts(rows: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By word bucket, how many texts hold it: toxic ones, clean ones, all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, counts = WordHasher(), np.zeros((3, WORD_BUCKETS), np.int64)
        for batch in batches:
            for part in text_slices(batch):
                hashes, bounds = hasher.words(pc.fill_null(part.column("text"), ""))
                at = _bucket(hashes)
                kinds = pc.fill_null(part.column("toxic"), 2).to_pylist()
                for kind, a, b in zip(kinds, bounds[:-1].tolist(), bounds[1:].tolist()):
                    counts[kind, np.unique(at[a:b])] += 1
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen.astype(np.int32)), *[pa.array(c[seen]) for c in counts]],
            names=["bucket", "clean", "toxic", "other"])

    sums = (rows.mapInArrow(count, "bucket int, clean long, toxic long, other long")
                .groupBy("bucket").agg(F.sum("toxic"), F.sum("clean"), F.sum("other"))
                .toPandas())
    counts = np.zeros((3, WORD_BUCKETS))
    counts[:, sums.iloc[:, 0].to_numpy(int)] = sums.iloc[:, 1:].to_numpy(float).T
    return counts[0], counts[1], counts.sum(axis=0)


def fit_toxicity(documents: DataFrame, labels: DataFrame,
                 training_texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 0/1) over ``documents`` (doc_id, text).

    The prior counts words over all documents; at most ``training_texts``
    labelled ones are learned from. Rows without an id or a 0/1 label teach
    nothing; a document labelled both ways counts as toxic. With no labelled
    text at all, every text later scores 0.
    """
    pickle_by_value(__name__, "ctsentry.llm.batches", "ctsentry.llm.hashing",
                    "ctsentry.llm.logistic")
    rows = _with_training_labels(documents, labels, training_texts)
    toxic, clean, corpus = _count_texts(rows)
    word_scores = word_log_odds(toxic, clean, corpus)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for part in text_slices(batch):
                scored = list(_text_scores(pc.fill_null(part.column("text"), ""), hasher,
                                           word_scores))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([[s for *_, s in maximal_segments(x)] for x in scored],
                              pa.list_(pa.float64())),
                     pa.array([len(x) for x in scored], pa.int32()), part.column("toxic")],
                    names=["segments", "words", "toxic"])

    # one row for each of the at most training_texts labelled texts
    seen = (rows.filter("toxic is not null")
                .mapInArrow(segments, "segments array<double>, words int, toxic int")
                .filter("words > 0").toPandas())
    if not len(seen):
        return ToxicityModel(word_scores, offset=-np.inf)
    rate = chance_rate(word_scores, clean)
    spread = [rate * max(x, default=0.0) - math.log(n)
              for x, n, toxic_text in zip(seen["segments"], seen["words"], seen["toxic"])
              if not toxic_text]
    log_count = float(np.median(spread)) + math.log(math.log(2)) if spread else 0.0
    model = ToxicityModel(word_scores, rate, log_count)
    surprises = [surprise(model.log_expected(np.asarray(x, float), n))
                 for x, n in zip(seen["segments"], seen["words"])]
    slope, offset = logistic_curve(np.array(surprises), seen["toxic"].to_numpy())
    return dataclasses.replace(model, slope=max(slope, 0.0), offset=offset)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with ``toxicity`` (0 to 1) and its ``toxic_passages``.

    A passage gives the positions of its first and last word in the text, its
    score, and the natural log of how many passages like it a clean text of this
    length would hold by chance (at most one). Null and empty texts hold none.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vars(model))

    def start():
        fitted, hasher = ToxicityModel(**shared.value), WordHasher()

        def compute(texts: pa.Array) -> list:
            found = [passages(x, fitted)
                     for x in _text_scores(texts, hasher, fitted.word_scores)]
            surprises = np.array([surprise(np.array([p[3] for p in x])) for x in found])
            return [pa.array(logistic(fitted.slope * surprises + fitted.offset)),
                    pa.array([[dict(zip(PASSAGE_FIELDS, p))
                               for p in x] for x in found], PASSAGE_ARROW)]

        return compute

    pickle_by_value(__name__, "ctsentry.llm.hashing", "ctsentry.llm.logistic")
    return add_text_columns(documents, StructType([
        StructField("toxicity", DoubleType()), StructField("toxic_passages", PASSAGES)]), start)
