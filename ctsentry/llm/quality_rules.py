"""Rule-based text quality: a table of thresholds compiled into one projection.

Each rule bounds a ratio of counts. The counts come from one pass over the words
and lines of a text, with Spark's own functions only.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctsentry.llm.expressions import let, total, words_of

#: Words of a repetition window.
WINDOW = 5

#: Frequent function words of the corpus languages: English, French, German, Spanish.
STOP_WORDS = """
    the of and to in a is that for it as was with be by on not he this are or his from at which
    le la les de des du un une et en que qui dans pour sur par au avec ce il est ne pas
    der die das und von zu den mit im für auf ist ein eine nicht dem sich des an als auch es
    el los las y un una que del por con para su al lo se no
    """.split()


@dataclasses.dataclass(frozen=True)
class Rule:
    """Keep texts where ``part`` divided by ``whole`` lies from ``low`` to ``high``."""

    part: str
    whole: str
    low: float = 0.0
    high: float = float("inf")


RULES = [
    Rule("word_chars", "n_words", 2.0, 15.0),
    Rule("n_symbols", "n_words", high=0.3),
    Rule("n_shouts", "n_words", high=0.5),
    Rule("n_stop_words", "n_words", 0.02),
    Rule("n_dup_lines", "n_lines", high=0.3),
]


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of ``WINDOW`` words that the text holds twice or more.

    Windows are compared by 64-bit hashes.
    """

    def windows(hashes: Column) -> Column:
        return F.when(F.size(hashes) < WINDOW, F.array().cast("array<bigint>")).otherwise(
            F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW), lambda i: F.xxhash64(
                *[F.get(hashes, i + k) for k in range(WINDOW)])))

    def twins(placed: Column) -> Column:
        """Places of windows that have an equal neighbour in hash order."""
        return F.sort_array(F.transform(
            F.filter(placed, lambda w, i: F.coalesce(
                (F.get(placed, i - 1)["hash"] == w["hash"])
                | (F.get(placed, i + 1)["hash"] == w["hash"]),
                F.get(placed, i - 1)["hash"] == w["hash"],
                F.get(placed, i + 1)["hash"] == w["hash"], F.lit(False))),
            lambda w: w["place"]))

    def covered(found: Column) -> Column:
        by_hash = F.sort_array(F.transform(found, lambda h, i: F.struct(
            h.alias("hash"), i.alias("place"))))
        return let(let(by_hash, twins), lambda places: total(F.transform(
            places, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(
                F.get(places, i + 1) - p, F.lit(WINDOW))).cast("long"))))

    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: let(
        windows(hashes), lambda found: F.when(
            F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long"))
        .otherwise(covered(found))))


def text_counts(text: Column) -> Column:
    """A struct of all counts that rules refer to."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(words_of(text), lambda words: let(lines, lambda own: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"[!?]")).cast("long").alias("n_shouts"),
        F.size(own).cast("long").alias("n_lines"),
        (F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
        F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long")
        .alias("n_stop_words"),
        repeated_words(words).alias("n_repeat_words"))))


def apply_rules(documents: DataFrame, rules: list[Rule] | None = None, least_words: int = 10,
                most_repeated: float = 0.2) -> DataFrame:
    """``documents`` with the counts of each text, ``base_failed`` and ``kept``.

    A text fails at the base with under ``least_words`` words or more than
    ``most_repeated`` of them in repeated windows; it is kept when it does not and
    meets every rule. Null texts count as empty and fail. A ratio to nothing is 0.
    """
    counts = F.col("_counts")
    failed = (counts["n_words"] < least_words) | (
        100 * counts["n_repeat_words"] > round(100 * most_repeated) * counts["n_words"])
    met = F.lit(True)
    for rule in RULES if rules is None else rules:
        ratio = F.coalesce(F.try_divide(counts[rule.part], counts[rule.whole]), F.lit(0.0))
        met &= ratio.between(rule.low, rule.high)
    return (documents.withColumn("_counts", text_counts(F.coalesce("text", F.lit(""))))
                     .withColumns({"base_failed": failed, "kept": ~failed & met})
                     .select(*[f"`{c}`" for c in documents.columns], "_counts.*", "base_failed",
                             "kept"))
