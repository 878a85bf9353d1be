"""Jobs over the stored corpus tables: one function of ``(spark, tables_dir)`` each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctsentry.llm import (alignment, best_fit, bpe, chat, credentials, packing, personal_data,
                          quality_model, quality_rules, repair, simhash, toxicity, vector_search)
from ctsentry.llm.bpe import read_tokenizer
from ctsentry.sources.tables import table_path


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def held_out(folds: int, fold: int) -> Column:
    """True for the fold of documents that no model learns from; false without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, from labels outside the held-out fifth."""
    documents = corpus_table(spark, tables_dir, "documents")
    labels = corpus_table(spark, tables_dir, "labels").filter(~held_out(5, 0))
    scored = toxicity.score_toxicity(documents.select("doc_id", "text"),
                                     toxicity.fit_toxicity(documents, labels))
    return scored.select("doc_id", held_out(5, 0).alias("held_out"),
                         F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
                         "toxic_passages")


def run_quality_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, from trusted ones outside the held-out third."""
    documents = corpus_table(spark, tables_dir, "documents")
    labels = corpus_table(spark, tables_dir, "labels").filter(~held_out(3, 1))
    scored = quality_model.score_quality(documents.select("doc_id", "text"),
                                         quality_model.fit_quality(documents, labels))
    return scored.select("doc_id", held_out(3, 1).alias("held_out"),
                         F.col("text_quality").alias("score"),
                         (F.col("text_quality") >= 0.5).cast("int").alias("predicted"))


def run_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document in its training sequence, with a checksum of its ids."""
    packed = packing.pack(corpus_table(spark, tables_dir, "documents"), read_tokenizer(spark))
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def run_best_fit_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document in one of few sequences, with a checksum of its ids."""
    packed = best_fit.pack_best_fit(corpus_table(spark, tables_dir, "documents"),
                                    read_tokenizer(spark))
    return packed.select("doc_id", "piece", "start", "length",
                         F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")


def run_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    tokenizer = read_tokenizer(spark)
    encoded = bpe.encode_texts(
        corpus_table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer)
    digests = encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256)
        .alias("ids_sha256"), "token_ids")
    return bpe.decode_tokens(digests, tokenizer).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("token_names", 256).alias("decoded_sha256"),
        F.sha2("decoded_text", 256).alias("text_sha256"))


def span_texts(spans: Column) -> Column:
    """An array of ``kind:start:end`` from an array of spans."""
    return F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, their digest, all spans."""
    found = credentials.find_secrets(
        corpus_table(spark, tables_dir, "documents").select("doc_id", "text"),
        credentials.read_ranks(spark))
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *[count_kind(F.col("secrets"), kind).alias(f"n_{kind}")
                    for kind in ("assign", "access", "hex")],
        F.sha2(F.array_join(span_texts(known), ","), 256).alias("base_sha256"),
        F.array_join(span_texts(F.col("secrets")), ",").alias("spans"))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(corpus_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                         .alias("fingerprint"), "component_id")


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = quality_rules.apply_rules(
        corpus_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format whole conversations (conv_id, turn, role, text) and digest what they read back as.

    Rows of one turn are ordered by role and text.
    """
    formatted = chat.format_reply_trees(
        chat.chains(conversations, "conv_id", ["turn", "role", "text"]), branches=1)
    trained = F.array_join(F.transform(F.filter("segments", lambda s: s["trained"]),
                                       lambda s: chat.unescape(s["text"])), "")
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"],
                                                    F.lit("\n")))
    return (formatted.select(F.col("tree_id").alias("conv_id"), "formatted",
                             chat.read_turns(F.col("formatted")).alias("turns"),
                             trained.alias("trained"))
                     .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                             F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                             F.char_length("trained").cast("long").alias("loss_chars"),
                             F.sha2("trained", 256).alias("loss_sha256"),
                             F.char_length("formatted").cast("long").alias("formatted_chars")))


def run_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every document."""
    aligned = alignment.align_tokens(
        corpus_table(spark, tables_dir, "documents").select("doc_id", "text"),
        *alignment.read_tokenizers(spark))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.rate_links(aligned.select(
        "doc_id", *alignment.COUNTS, digest.alias("groups_sha256"), "pairs", "uses"))


def repair_digests(conversations: DataFrame) -> DataFrame:
    """Faults and repairs of whole conversations, with a digest of the repaired turns."""
    turns = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repair.repair_conversations(conversations).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.sha2(F.array_join(turns, "\n"), 256).alias("repaired_sha256"))


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts of the known forms, their digest, all spans."""
    documents = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(documents,
                                             personal_data.fit_shapes(documents))
    spans = F.col("personal_data")
    known = F.filter(spans, lambda s: s["kind"].isin("email", "ip", "card", "phone"))
    return found.select(
        "doc_id", *[count_kind(spans, kind).alias(f"n_{kind}")
                    for kind in ("email", "ip", "card", "phone")],
        F.sha2(F.array_join(span_texts(known), ","), 256).alias("base_sha256"),
        F.array_join(span_texts(spans), ",").alias("spans"))


def run_vector_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches by inner product for every hundredth vector."""
    return vector_search.search(corpus_table(spark, tables_dir, "embeddings"),
                                F.col("vec_id") % 100 == 0)
