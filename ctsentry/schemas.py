"""Declared schemas of every stored table. Nothing is inferred from data."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
B = T.LongType()
NTZ = T.TimestampNTZType()
TS = T.TimestampType()

LOG_LIST = T.StructType([
    T.StructField("operator_name", S),
    T.StructField("logs", T.ArrayType(T.StructType([
        T.StructField("description", S),
        T.StructField("url", S),
        T.StructField("state", T.MapType(S, T.StructType([T.StructField("timestamp", S)]))),
    ]))),
])

LOG_HEADS = T.StructType([
    T.StructField("url", S),
    T.StructField("tree_size", B),
    T.StructField("fetched_at", TS),
])

LOG_OFFSETS = T.StructType([
    T.StructField("url", S),
    T.StructField("next_index", B),
])

LOG_ENTRIES = T.StructType([
    T.StructField("log_url", S),
    T.StructField("entry_index", B),
    T.StructField("leaf_input", S),
    T.StructField("extra_data", S),
])

STAGED_LINES = T.StructType([
    T.StructField("file_name", S),
    T.StructField("staged_at", TS),
    T.StructField("line", S),
])

BRANDS = T.StructType([
    T.StructField("brand_name", S),
    T.StructField("brand_token", S),
    T.StructField("legit_domains", T.ArrayType(S)),
    T.StructField("keywords", T.ArrayType(S)),
])

COMBO_TERMS = T.StructType([T.StructField("term", S)])

PUBLIC_SUFFIXES = T.StructType([T.StructField("suffix", S)])

TABLES = {
    "log_list": LOG_LIST,
    "log_heads": LOG_HEADS,
    "log_offsets": LOG_OFFSETS,
    "log_entries": LOG_ENTRIES,
    "staged_lines": STAGED_LINES,
    "brands": BRANDS,
    "brands_next": BRANDS,
    "combo_terms": COMBO_TERMS,
    "public_suffixes": PUBLIC_SUFFIXES,
}

RAW = T.StructType([
    T.StructField("v", T.VariantType()),
    T.StructField("file_name", S),
    T.StructField("loaded_at", NTZ),
])

SILVER_COLUMNS = [
    "cert_sha256", "domain", "registered_sld", "tld", "sld_norm", "is_wildcard",
    "issuer", "not_before", "not_after", "seen_at", "ct_log",
]

SILVER = T.StructType([
    T.StructField("cert_sha256", S),
    T.StructField("domain", S),
    T.StructField("registered_sld", S),
    T.StructField("tld", S),
    T.StructField("sld_norm", S),
    T.StructField("is_wildcard", T.BooleanType()),
    T.StructField("issuer", S),
    T.StructField("not_before", NTZ),
    T.StructField("not_after", NTZ),
    T.StructField("seen_at", NTZ),
    T.StructField("ct_log", S),
    T.StructField("loaded_at", NTZ),
])

ALERTS = T.StructType([
    *[T.StructField(c, S) for c in ("domain", "brand_name", "cert_sha256", "issuer")],
    T.StructField("seen_at", NTZ),
    T.StructField("not_before", NTZ),
    T.StructField("tld", S),
    T.StructField("edit_dist", T.IntegerType()),
    T.StructField("jw_sim", T.IntegerType()),
    T.StructField("attack_type", S),
    T.StructField("threat_score", T.IntegerType()),
    T.StructField("severity", S),
    T.StructField("scored_at", TS),
])

ALERT_COLUMNS = ALERTS.fieldNames()

# What the silver stream stores: rows know their staged file and micro-batch.
STREAM_SILVER = T.StructType([*SILVER.fields, T.StructField("file_name", S),
                              T.StructField("batch_id", T.LongType())])
STREAM_ALERTS = T.StructType([*ALERTS.fields, T.StructField("file_name", S),
                              T.StructField("batch_id", T.LongType())])

TRIAGE_COLUMNS = [
    "severity", "attack_type", "domain", "brand_name", "threat_score", "issuer", "seen_at",
]

IOC_COLUMNS = ["domain", "brand_name", "attack_type", "threat_score", "severity", "seen_at"]

MESSAGE_COLUMNS = [
    "log_url", "entry_index", "message_type", "sha256", "all_domains", "issuer_o",
    "not_before", "not_after", "seen", "source_name",
]
