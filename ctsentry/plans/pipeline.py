"""Composition of the batch pipeline from the stored tables.

staged lines -> RAW -> SILVER -> whitelist anti-join -> brand scoring -> alerts.
Each helper returns a lazy DataFrame; Catalyst plans the whole chain at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ctsentry.config import DEFAULT_SETTINGS, Settings
from ctsentry.functions.partitioning import spread
from ctsentry.operators import scoring, silver, whitelist
from ctsentry.sources import tables


def raw_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = tables.staged_lines(spark, tables_dir).select("file_name", "line")
    return silver.raw_load(spread(lines))


def silver_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SILVER rows of all staged lines taken as one batch."""
    return silver.silver_refresh(raw_from_tables(spark, tables_dir))


def kept_from_tables(spark: SparkSession, tables_dir: str,
                     settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """SILVER rows that survive the whitelist."""
    legit = whitelist.legit_domains(tables.brands(spark, tables_dir))
    return whitelist.drop_whitelisted(silver_from_tables(spark, tables_dir), legit)


def alerts_from_tables(spark: SparkSession, tables_dir: str,
                       settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The alert table computed over all staged lines."""
    return alerts_from_silver(spark, tables_dir, silver_from_tables(spark, tables_dir), settings)


def alerts_from_silver(spark: SparkSession, tables_dir: str, silver_df: DataFrame,
                       settings: Settings = DEFAULT_SETTINGS,
                       extra_columns: list[str] | None = None) -> DataFrame:
    brands = tables.brands(spark, tables_dir)
    legit = whitelist.legit_domains(brands)
    kept = whitelist.drop_whitelisted(silver_df, legit)
    return scoring.alerts(kept, brands, tables.combo_terms(spark, tables_dir), settings,
                          extra_columns=extra_columns)


def scored_pairs_from_tables(spark: SparkSession, tables_dir: str,
                             settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every kept (silver row, brand) pair with its features and score."""
    return scoring.scored_pairs(kept_from_tables(spark, tables_dir, settings),
                                tables.brands(spark, tables_dir),
                                tables.combo_terms(spark, tables_dir), settings)
