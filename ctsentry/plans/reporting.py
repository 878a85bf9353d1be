"""Report jobs over SILVER and the alert table, from the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ctsentry.operators import (campaigns, homographs, prefilter, reports, silver, suffixes, triage,
                                validity)
from ctsentry.plans import pipeline, refresh
from ctsentry.session import checkpoint_dir, scratch_path
from ctsentry.sources import tables


def run_alerts_daily_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.alerts_daily_by_brand(pipeline.alerts_from_tables(spark, tables_dir))


def run_brand_exposure_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.brand_exposure_daily(pipeline.alerts_from_tables(spark, tables_dir))


def run_domain_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.domain_history(pipeline.silver_from_tables(spark, tables_dir))


def run_issuer_abuse_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = triage.latest_alerts(pipeline.alerts_from_tables(spark, tables_dir))
    return reports.issuer_abuse_report(latest)


def run_new_alert_domains(spark: SparkSession, tables_dir: str,
                          since: str = "2026-09-24") -> DataFrame:
    return reports.new_alert_domains(pipeline.alerts_from_tables(spark, tables_dir), since)


def run_top_alert_domains(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return reports.top_alert_domains(pipeline.alerts_from_tables(spark, tables_dir), k)


def run_approx_distinct_names_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_names_daily(pipeline.silver_from_tables(spark, tables_dir))


def run_approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_score_quantiles(pipeline.alerts_from_tables(spark, tables_dir))


def run_domain_search(spark: SparkSession, tables_dir: str, text: str = "kestrelpay",
                      first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    return reports.domain_search(pipeline.silver_from_tables(spark, tables_dir), text,
                                 first_day, last_day)


def run_certificate_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaigns of alerting names; SILVER is checkpointed once and shared by
    the graph and the scoring."""
    checkpoint_dir(spark)
    silver_df = pipeline.silver_from_tables(spark, tables_dir).checkpoint(eager=True)
    alerts = pipeline.alerts_from_silver(spark, tables_dir, silver_df)
    return campaigns.certificate_campaigns(silver_df, alerts)


def run_prefilter_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    alerts = pipeline.alerts_from_tables(spark, tables_dir)
    return prefilter.prefilter_misses(alerts, tables.brands(spark, tables_dir))


def run_silver_cross_batch_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names stored more than once when each staged file is its own micro-batch.

    The silver stream deduplicates per staged file, so its rows equal the
    per-file deduplication of all staged lines computed here in one batch.
    """
    per_file = silver.silver_rows(pipeline.raw_from_tables(spark, tables_dir),
                                  batch_keys=["file_name"])
    return reports.silver_cross_batch_duplicates(per_file)


def run_lookalike_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which each alerting name held a valid certificate."""
    rows = pipeline.silver_from_tables(spark, tables_dir)
    return validity.lookalike_coverage(
        pipeline.alerts_from_silver(spark, tables_dir, rows, extra_columns=["not_after"]))


def run_issuer_response_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issuers by how late their lookalike certificates were first seen in a log."""
    checkpoint_dir(spark)
    rows = pipeline.silver_from_tables(spark, tables_dir).checkpoint(eager=True)
    return validity.issuer_response_time(rows, pipeline.alerts_from_silver(spark, tables_dir, rows))


def run_threshold_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every possible alert threshold would give, by brand."""
    return reports.threshold_review(pipeline.scored_pairs_from_tables(spark, tables_dir))


def run_homograph_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that imitate a brand with foreign or accented letters."""
    return homographs.homograph_alerts(pipeline.kept_from_tables(spark, tables_dir),
                                       tables.brands(spark, tables_dir))


def run_suffix_aware_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts by the label that was registered under a public suffix."""
    rows = suffixes.with_registrable_label(pipeline.silver_from_tables(spark, tables_dir),
                                           tables.public_suffixes(spark, tables_dir))
    return pipeline.alerts_from_silver(
        spark, tables_dir, rows, extra_columns=["public_suffix", "registered_sld"]).select(
        "domain", "brand_name", "cert_sha256", "public_suffix", "registered_sld", "edit_dist",
        "jw_sim", "attack_type", "threat_score", "severity")


def run_alert_retractions(spark: SparkSession, tables_dir: str,
                          store_path: str | None = None) -> DataFrame:
    """The stored alerts that the next brand reference takes out, with the reason."""
    store = store_path or scratch_path(spark, "alerts")
    checkpoint_dir(spark)
    rows = pipeline.silver_from_tables(spark, tables_dir).checkpoint(eager=True)
    terms = tables.combo_terms(spark, tables_dir)
    refresh.refresh_alerts(spark, store, rows, tables.brands(spark, tables_dir), terms)
    return refresh.retract_alerts(spark, store, rows, tables.brands_next(spark, tables_dir), terms)
