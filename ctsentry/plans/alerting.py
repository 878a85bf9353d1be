"""Batch jobs from the stored tables to SILVER, alerts, the analyst queue and
the governed outputs. Each job takes the session and the folder holding the
tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctsentry import schemas
from ctsentry.config import DEFAULT_ROLE, DEFAULT_SETTINGS, DEFAULT_TLP, Settings
from ctsentry.operators import governance, scoring, silver, triage, whitelist
from ctsentry.plans import pipeline
from ctsentry.session import scratch_path
from ctsentry.sources import stores, tables


# --- reference data -----------------------------------------------------------

def run_brand_reference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Protected brands with their declared types."""
    return tables.brands(spark, tables_dir).select(
        "brand_name", "brand_token", "legit_domains", "keywords")


def run_legit_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return whitelist.legit_domains(tables.brands(spark, tables_dir))


# --- RAW and SILVER -----------------------------------------------------------

def run_raw_load(spark: SparkSession, tables_dir: str, raw_path: str | None = None) -> DataFrame:
    """Load every valid staged line into a RAW table and read it back."""
    path = raw_path or scratch_path(spark, "raw")
    # a file's lines stay together, so that a stream over the table meets them in one batch
    lines = tables.staged_lines(spark, tables_dir).select("file_name", "line")
    stores.append_raw(silver.raw_load(lines.repartition("file_name")), path)
    return stores.read_raw(spark, path)


def run_extract_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.extract_fields(pipeline.raw_from_tables(spark, tables_dir))


def run_explode_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.explode_domains(pipeline.raw_from_tables(spark, tables_dir)).select(
        "file_name", "cert_sha256", "raw_domain", "seen_at", "ct_log")


def run_domain_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = silver.explode_domains(pipeline.raw_from_tables(spark, tables_dir))
    return silver.domain_parts(names).select(
        "file_name", "cert_sha256", "raw_domain", "domain", "is_wildcard",
        "registered_sld", "tld")


def run_homoglyph_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = silver.explode_domains(pipeline.raw_from_tables(spark, tables_dir))
    return silver.homoglyph_fold(silver.domain_parts(names)).select(
        "file_name", "cert_sha256", "domain", "registered_sld", "sld_norm")


def run_dedupe_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.silver_rows(pipeline.raw_from_tables(spark, tables_dir))


def run_silver_refresh(spark: SparkSession, tables_dir: str,
                       silver_path: str | None = None) -> DataFrame:
    """One batch of all staged lines appended to a SILVER table laid out by day."""
    path = silver_path or scratch_path(spark, "silver")
    stores.append_silver(pipeline.silver_from_tables(spark, tables_dir), path)
    return stores.read_silver(spark, path).select(*schemas.SILVER.fieldNames())


def run_silver_write(spark: SparkSession, tables_dir: str,
                     silver_path: str | None = None) -> DataFrame:
    """Deduplicated rows appended to the day-partitioned SILVER table, read back."""
    path = silver_path or scratch_path(spark, "silver")
    stores.append_silver(silver.silver_rows(pipeline.raw_from_tables(spark, tables_dir)), path)
    return stores.read_silver(spark, path)


def run_raw_quarantine(spark: SparkSession, tables_dir: str,
                       quarantine_path: str | None = None) -> DataFrame:
    """Staged lines that give no silver name, written apart from RAW and read back."""
    path = quarantine_path or scratch_path(spark, "quarantine")
    bad = silver.raw_quarantine(tables.staged_lines(spark, tables_dir).select("file_name", "line"))
    bad.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# --- whitelist and scoring ----------------------------------------------------

def run_drop_whitelisted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pipeline.kept_from_tables(spark, tables_dir).select(*schemas.SILVER_COLUMNS)


def run_whitelist_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    legit = whitelist.legit_domains(tables.brands(spark, tables_dir))
    return whitelist.whitelist_hits(pipeline.silver_from_tables(spark, tables_dir), legit)


def run_brand_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = pipeline.kept_from_tables(spark, tables_dir)
    return scoring.brand_pairs(kept, tables.brands(spark, tables_dir)).select(
        "cert_sha256", "domain", "registered_sld", "sld_norm", "brand_name", "brand_token")


def _pairs(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return pipeline.scored_pairs_from_tables(spark, tables_dir).select(
        "cert_sha256", "domain", "brand_name", *cols)


def _compared(spark: SparkSession, tables_dir: str, column: str) -> DataFrame:
    """One feature of every pair that needs no similarity score."""
    return scoring.compared_pairs(
        pipeline.kept_from_tables(spark, tables_dir), tables.brands(spark, tables_dir),
        tables.combo_terms(spark, tables_dir)).select("cert_sha256", "domain", "brand_name",
                                                      column)


def run_pair_edit_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _compared(spark, tables_dir, "edit_dist")


def run_pair_jaro_winkler(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pairs(spark, tables_dir, "jw_sim")


def run_pair_contains_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _compared(spark, tables_dir, "contains_brand")


def run_combo_term_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = pipeline.kept_from_tables(spark, tables_dir)
    terms = scoring.combo_term_list(tables.combo_terms(spark, tables_dir))
    return kept.select("cert_sha256", "domain",
                       scoring.combo_term_flag(F.col("domain"), terms).alias("has_combo_term"))


def run_attack_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _compared(spark, tables_dir, "attack_type")


def run_threat_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pairs(spark, tables_dir, "threat_score")


def run_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pairs(spark, tables_dir, "threat_score", "severity")


def run_alerts(spark: SparkSession, tables_dir: str, gold_path: str | None = None,
               settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Score all of SILVER and write the gold alert table; return it as stored."""
    path = gold_path or scratch_path(spark, "gold")
    alerts = pipeline.alerts_from_tables(spark, tables_dir, settings)
    alerts.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(*schemas.ALERT_COLUMNS)


# --- analyst and partner views ------------------------------------------------

def run_latest_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return triage.latest_alerts(pipeline.alerts_from_tables(spark, tables_dir))


def run_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return triage.triage(pipeline.alerts_from_tables(spark, tables_dir))


def run_mask_fingerprint(spark: SparkSession, tables_dir: str,
                         role: str = DEFAULT_ROLE) -> DataFrame:
    alerts = pipeline.alerts_from_tables(spark, tables_dir)
    return governance.mask_fingerprint(alerts, role).select(
        "domain", "brand_name", "cert_sha256", "severity", "threat_score")


def run_visible_alerts(spark: SparkSession, tables_dir: str,
                       role: str = DEFAULT_ROLE) -> DataFrame:
    alerts = pipeline.alerts_from_tables(spark, tables_dir)
    return governance.visible_alerts(alerts, role).select(
        "domain", "brand_name", "cert_sha256", "severity", "threat_score", "seen_at")


def run_alerts_for_role(spark: SparkSession, tables_dir: str,
                        role: str = DEFAULT_ROLE) -> DataFrame:
    return governance.alerts_for_role(pipeline.alerts_from_tables(spark, tables_dir), role)


def run_ioc_feed(spark: SparkSession, tables_dir: str, role: str = DEFAULT_ROLE) -> DataFrame:
    return governance.ioc_feed(pipeline.alerts_from_tables(spark, tables_dir), role)


def run_tlp_label(spark: SparkSession, tables_dir: str, level=DEFAULT_TLP) -> DataFrame:
    feed = governance.ioc_feed(pipeline.alerts_from_tables(spark, tables_dir), DEFAULT_ROLE)
    return governance.tlp_label(feed, level)


def run_partner_export(spark: SparkSession, tables_dir: str, export_path: str | None = None,
                       level=DEFAULT_TLP) -> DataFrame:
    path = export_path or os.path.join(scratch_path(spark, "partner"), "ioc_feed")
    return governance.partner_export(pipeline.alerts_from_tables(spark, tables_dir), path, level)
