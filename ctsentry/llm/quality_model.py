"""Text quality learned from trusted good texts and unlabelled ones.

A linear classifier over shape features of a text (cases, symbols, marks, lines,
word lengths, repetition) minimises the non-negative positive-unlabelled risk:
trusted texts give the risk of missing good text, and all texts together, less
the share that good texts take of them, give the risk of passing bad text. That
share, the class prior, is estimated from how typical all texts are of the
trusted ones. No text labelled as bad is ever needed.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from ctsentry.llm.batches import add_text_columns
from ctsentry.llm.hashing import WordHasher
from ctsentry.llm.logistic import logistic
from ctsentry.session import checkpoint_dir, pickle_by_value

#: At most this many trusted texts are learned from, chosen by a hash of their ids.
TRUSTED_TEXTS = 20_000

#: Kinds of ASCII bytes; all others count as letters.
_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\v\f",
          "\r\n", ".,;:'\"()-", "!?"]
_LOWER, _UPPER, _DIGIT, _BLANK, _LINE, _STOP, _SHOUT, _SYMBOL = range(8)
FEATURES = ["upper_letters", "digits", "symbols", "shouts", "stops", "lines", "word_length",
            "words", "repeated_pairs", "repeated_words"]


def _kind_of_byte() -> np.ndarray:
    kinds = np.full(256, _SYMBOL, np.uint8)
    kinds[128:] = _LOWER
    for kind, characters in enumerate(_KINDS):
        kinds[list(characters.encode())] = kind
    return kinds


class ShapeFeatures:
    """The feature vector of each text of an Arrow array."""

    def __init__(self):
        self.hasher, self.kinds = WordHasher(), _kind_of_byte()

    def __call__(self, texts: pa.Array) -> np.ndarray:
        hashes, bounds = self.hasher.words(texts)
        counts = np.array([np.bincount(self.kinds[np.frombuffer(t.as_buffer(), np.uint8)],
                                       minlength=8) for t in texts], float).reshape(-1, 8)
        words = np.diff(bounds).astype(float)
        repeats = np.zeros((len(texts), 2))
        for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            own = hashes[a:b]
            pairs = own[:-1] * np.uint64(3) + own[1:]
            repeats[row] = [1 - len(np.unique(x)) / max(len(x), 1) if len(x) else 0
                            for x in (pairs, own)]
        letters = counts[:, _LOWER] + counts[:, _UPPER]
        per_word = counts / np.maximum(words, 1)[:, None]
        return np.stack([
            np.log(0.01 + counts[:, _UPPER] / np.maximum(letters, 1)),
            np.log(0.01 + per_word[:, _DIGIT]), np.log(0.01 + per_word[:, _SYMBOL]),
            np.log(0.01 + per_word[:, _SHOUT]), np.log(0.02 + per_word[:, _STOP]),
            np.log(0.01 + per_word[:, _LINE]), np.log((1 + letters) / (1 + words)),
            np.log1p(words), np.log(0.02 + repeats[:, 0]), repeats[:, 1]], axis=1)


@dataclasses.dataclass(frozen=True)
class QualityModel:
    """Weights over standardised features, the last for the constant; ``prior`` of good text."""

    centre: np.ndarray
    width: np.ndarray
    weights: np.ndarray
    prior: float

    def design(self, features: np.ndarray) -> np.ndarray:
        scaled = np.clip((features - self.centre) / self.width, -8, 8)
        return np.concatenate([scaled, np.ones((len(scaled), 1))], axis=1)

    def score(self, features: np.ndarray) -> np.ndarray:
        return logistic(self.design(features) @ self.weights)


def _sums(features: DataFrame, of_batch) -> np.ndarray:
    """The sum over all rows of the vectors that ``of_batch`` gives for feature matrices."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            flat = batch.column("features").flatten().to_numpy(zero_copy_only=False)
            total = total + of_batch(flat.reshape(batch.num_rows, -1))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total.astype(float))],
                names=["place", "value"])

    rows = (features.select("features").mapInArrow(run, "place int, value double")
                    .groupBy("place").agg(F.sum("value")).collect())
    return np.array([v for _, v in sorted(map(tuple, rows))])


def class_prior(features: DataFrame, trusted: np.ndarray, least_share: float = 0.5) -> float:
    """The largest share that good text can have of all texts.

    Texts are put into 50 classes by their distance from the trusted ones, equally
    filled by these. However far the typical set reaches, good text fills it in
    proportion, so the smallest ratio of all to trusted texts within it, over sets
    with at least ``least_share`` of the trusted ones, bounds the prior.
    """
    centre = trusted.mean(axis=0)
    inverse = np.linalg.inv(np.cov(trusted.T) + 1e-3 * np.eye(trusted.shape[1]))

    def distance(x: np.ndarray) -> np.ndarray:
        return np.einsum("ij,jk,ik->i", x - centre, inverse, x - centre)

    edges = np.quantile(distance(trusted), np.linspace(0, 1, 51)[1:])
    counts = _sums(features, lambda x: np.bincount(np.searchsorted(edges, distance(x)),
                                                   minlength=len(edges) + 1))
    within = np.cumsum(counts)[:-1] / counts.sum()
    own = np.searchsorted(np.sort(distance(trusted)), edges, side="right") / len(trusted)
    return float(np.clip((within / own)[own >= least_share].min(), 0.05, 0.99))


def fit_quality(documents: DataFrame, labels: DataFrame, trusted_texts: int = TRUSTED_TEXTS,
                ridge: float = 1e-3, rounds: int = 25) -> QualityModel:
    """Learn from the documents that ``labels`` (doc_id, quality) marks with 1, and all others.

    Both the prior and the unlabelled risk cover every document; at most
    ``trusted_texts`` good ones are learned from. Newton steps lower the risk until
    they change nothing, are shortened where the estimated risk of passing bad text
    would turn negative, and end after ``rounds``. With under 30 trusted texts
    every text later scores 0.5.
    """
    pickle_by_value(__name__, "ctsentry.llm.batches", "ctsentry.llm.hashing",
                    "ctsentry.llm.logistic")
    checkpoint_dir(documents.sparkSession)
    chosen = (labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
                    .groupBy("doc_id").agg(F.min("quality").alias("quality"))
                    .filter("quality = 1").select("doc_id", F.lit(True).alias("trusted"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted_texts))
    features = (text_features(documents.select("doc_id", "text"))
                .join(F.broadcast(chosen), "doc_id", "left")
                .select("features", "trusted").checkpoint())
    # one row for each of the at most trusted_texts trusted texts
    rows = features.filter("trusted").toPandas()["features"]
    empty = np.zeros(len(FEATURES) + 1)
    if len(rows) < 30:
        return QualityModel(empty[1:], empty[1:] + 1, empty, 0.5)
    trusted = np.stack(rows)
    prior = class_prior(features, trusted)
    model = QualityModel(trusted.mean(axis=0), np.maximum(trusted.std(axis=0), 0.05), empty, prior)
    good = model.design(trusted)

    def state(weights: np.ndarray) -> tuple[float, float, np.ndarray, np.ndarray]:
        """Total risk, its part for bad text, gradient and curvature."""
        size = len(weights)

        def of_batch(x: np.ndarray) -> np.ndarray:
            a = model.design(x)
            z = a @ weights
            p = logistic(z)
            return np.concatenate([[len(a), np.logaddexp(0, z).sum()], a.T @ p,
                                   ((a * (p * (1 - p))[:, None]).T @ a).ravel()])

        sums = _sums(features, of_batch)
        count, passed = sums[0], sums[1] / sums[0]
        z = good @ weights
        bad = passed - prior * np.logaddexp(0, z).mean()
        risk = prior * np.logaddexp(0, -z).mean() + max(bad, 0) + ridge * weights @ weights / 2
        slope = sums[2:2 + size] / count - prior * good.mean(axis=0) + ridge * weights
        curve = sums[2 + size:].reshape(size, size) / count + ridge * np.eye(size)
        return risk, bad, slope, curve

    weights, (risk, _, slope, curve) = empty, state(empty)
    step = np.linalg.solve(curve, slope)
    for _ in range(rounds):
        moved = state(weights - step)
        if moved[1] >= 0 and moved[0] <= risk:
            weights, gain = weights - step, risk - moved[0]
            risk, _, slope, curve = moved
            step = np.linalg.solve(curve, slope)
            if gain < 1e-4:
                break
        else:
            step = step / 2
            if np.abs(step).max() < 1e-3:
                break
    return dataclasses.replace(model, weights=weights)


def text_features(documents: DataFrame) -> DataFrame:
    """``documents`` with the shape ``features`` of each text, in the order of ``FEATURES``."""

    def start():
        shape = ShapeFeatures()

        def compute(texts: pa.Array) -> list:
            found = shape(texts)
            return [pa.ListArray.from_arrays(
                np.arange(len(found) + 1, dtype=np.int32) * len(FEATURES), found.ravel())]

        return compute

    pickle_by_value(__name__, "ctsentry.llm.hashing")
    return add_text_columns(documents, StructType([
        StructField("features", ArrayType(DoubleType()))]), start)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents`` with ``text_quality`` (0 to 1; null texts count as empty)."""

    def start():
        shape = ShapeFeatures()
        return lambda texts: [pa.array(model.score(shape(texts)))]

    pickle_by_value(__name__, "ctsentry.llm.hashing", "ctsentry.llm.logistic")
    return add_text_columns(documents, StructType([
        StructField("text_quality", DoubleType())]), start)
