"""Access policies of the alert table, written as transforms.

Roles inherit ADMIN > ENGINEER > ANALYST > PARTNER and both policies ask only
whether the reader holds ANALYST, so the first three see everything; an
unknown role is treated as a partner. These transforms shape what a reader is
given; they are not a security boundary on their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctsentry import schemas
from ctsentry.operators.scoring import SCORING_CTES
from ctsentry.config import (CONFIRMED_SEVERITIES, DEFAULT_ROLE, DEFAULT_TLP, MASKED_FINGERPRINT,
                             PRIVILEGED_ROLES, TLP_LEVELS)


def is_privileged(role: str | None) -> bool:
    return role in PRIVILEGED_ROLES


def mask_fingerprint(alerts: DataFrame, role: str | None = DEFAULT_ROLE) -> DataFrame:
    """Below ANALYST, every ``cert_sha256`` (null too) becomes the mask text."""
    if is_privileged(role):
        return alerts
    return alerts.withColumn("cert_sha256", F.lit(MASKED_FINGERPRINT))


def visible_alerts(alerts: DataFrame, role: str | None = DEFAULT_ROLE) -> DataFrame:
    """Below ANALYST, only CRITICAL and HIGH rows are visible."""
    if is_privileged(role):
        return alerts
    return alerts.filter(F.col("severity").isin(*CONFIRMED_SEVERITIES))


def alerts_for_role(alerts: DataFrame, role: str | None = DEFAULT_ROLE) -> DataFrame:
    """What a reader of the alert table sees: row policy, then mask."""
    return mask_fingerprint(visible_alerts(alerts, role), role)


def ioc_feed(alerts: DataFrame, role: str | None = DEFAULT_ROLE) -> DataFrame:
    """The indicator feed: visible rows with six public columns, not deduplicated."""
    return visible_alerts(alerts, role).select(*schemas.IOC_COLUMNS)


def check_tlp(level) -> str:
    if level not in TLP_LEVELS:
        raise ValueError(f"unknown TLP level {level!r}; expected one of {', '.join(TLP_LEVELS)}")
    return level


def tlp_label(df: DataFrame, level=DEFAULT_TLP) -> DataFrame:
    """Label a dataset with a TLP level: a ``tlp`` column, plus column metadata
    that Parquet keeps, so the label travels with the stored files."""
    level = check_tlp(level)
    labelled = df.withColumn("tlp", F.lit(level))
    for name in labelled.columns:
        labelled = labelled.withMetadata(name, {"tlp": level})
    return labelled


def partner_export(alerts: DataFrame, path: str, level=DEFAULT_TLP) -> DataFrame:
    """Publish the partner feed, labelled, to its own new location; return what
    a reader of that location sees. The level is checked before anything is
    written, and an existing location is never replaced."""
    level = check_tlp(level)
    feed = tlp_label(ioc_feed(alerts, DEFAULT_ROLE), level)
    feed.write.mode("errorifexists").parquet(path)
    return alerts.sparkSession.read.parquet(path)


# Reference SQL (DuckDB) for the partner role.
MASKED_ALERTS_SQL = f"""WITH {SCORING_CTES}
SELECT domain, brand_name, '{MASKED_FINGERPRINT}' AS cert_sha256, severity, threat_score
FROM alert_rows"""

VISIBLE_ALERTS_SQL = f"""WITH {SCORING_CTES}
SELECT domain, brand_name, cert_sha256, severity, threat_score, seen_at FROM alert_rows
WHERE severity IN ('CRITICAL', 'HIGH')"""

IOC_FEED_SQL = f"""WITH {SCORING_CTES}
SELECT domain, brand_name, attack_type, threat_score, severity, seen_at FROM alert_rows
WHERE severity IN ('CRITICAL', 'HIGH')"""

TLP_LABELLED_FEED_SQL = f"""WITH {SCORING_CTES}
SELECT domain, brand_name, attack_type, threat_score, severity, seen_at, '{DEFAULT_TLP}' AS tlp
FROM alert_rows WHERE severity IN ('CRITICAL', 'HIGH')"""
