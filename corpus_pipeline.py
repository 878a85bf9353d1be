"""From raw documents to packed training sequences, in stages written to storage.

Every stage takes ``(spark, documents, tables_dir)`` and works on all that the
stage before it kept. ``tables_dir`` holds the labels that the classifiers
learn from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctsentry.llm.bpe import read_tokenizer
from ctsentry.llm.jobs import corpus_table
from ctsentry.llm.packing import pack
from ctsentry.llm.personal_data import fit_shapes, masked
from ctsentry.llm.quality_model import fit_quality, score_quality
from ctsentry.llm.simhash import keep_one_of_each
from ctsentry.llm.toxicity import fit_toxicity, score_toxicity
from ctsentry.session import scratch_path


def set_aside(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with all other columns in one where no operator can touch them."""
    others = [F.col(f"`{c}`") for c in documents.columns if c not in ("doc_id", "text")]
    return documents.select("doc_id", "text", F.struct(F.lit(0).alias(""), *others).alias("others"))


def restore(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of documents that were set aside."""
    return rows.select(*[c if c in ("doc_id", "text") else f"others.`{c}`" for c in columns])


def drop_toxic(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity is under one half.

    Null and empty texts are scored like any other; repeated rows are scored alike, so all stay
    or all go. Every column comes out unchanged. Without labels nothing is dropped.
    """
    model = fit_toxicity(documents, corpus_table(spark, tables_dir, "labels"))
    kept = score_toxicity(set_aside(documents), model).filter("toxicity < 0.5")
    return restore(kept, documents.columns)


def drop_poor_quality(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose quality is one half or more; rows and columns as in ``drop_toxic``."""
    model = fit_quality(documents, corpus_table(spark, tables_dir, "labels"))
    kept = score_quality(set_aside(documents), model).filter("text_quality >= 0.5")
    return restore(kept, documents.columns)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, repeated rows included.

    Texts without words are one group. Every column comes out unchanged.
    """
    return restore(keep_one_of_each(set_aside(documents)), documents.columns)


def mask_personal_data(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with the kind of each piece of personal data in its place.

    Only ``text`` and ``n_chars``, if there is one, change; null texts stay null.
    """
    found = documents.withColumn("text", masked(F.col("text"), fit_shapes(documents)))
    if "n_chars" in documents.columns:
        found = found.withColumn("n_chars", F.char_length("text").cast("long"))
    return found


def pack_sequences(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's tokens in training sequences, similar documents together."""
    return pack(documents, read_tokenizer(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents; the last one's result."""
    documents = corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, documents, tables_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
