"""The analyst's view of the alert table: latest alert per name and brand, ranked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctsentry import schemas
from ctsentry.functions.ranking import first_per_key, global_rank
from ctsentry.operators.scoring import SCORING_CTES


def latest_order() -> list[Column]:
    """Latest seen time first, a null seen time counting as the latest; ties go
    to the smaller fingerprint, null last."""
    return [F.col("seen_at").desc_nulls_first(), F.col("cert_sha256").asc_nulls_last()]


def latest_alerts(alerts: DataFrame) -> DataFrame:
    """One row per (domain, brand_name): the latest by ``latest_order``."""
    cols = [c for c in schemas.ALERT_COLUMNS if c != "scored_at"]
    return first_per_key(alerts.select(*cols), ["domain", "brand_name"], latest_order())


def queue_order() -> list[Column]:
    return [F.col("threat_score").desc_nulls_last(), F.col("seen_at").desc_nulls_first(),
            F.col("domain").asc_nulls_last(), F.col("brand_name").asc_nulls_last()]


def triage(alerts: DataFrame) -> DataFrame:
    """The analyst queue: every alerting (domain, brand) once, most threatening first,
    with its 1-based ``queue_rank``. No limit."""
    latest = latest_alerts(alerts).select(*schemas.TRIAGE_COLUMNS)
    return global_rank(latest, queue_order(), "queue_rank")


# Reference SQL (DuckDB).
LATEST_ALERTS_SQL = f"""WITH {SCORING_CTES}
SELECT * FROM alert_rows
QUALIFY row_number() OVER (PARTITION BY domain, brand_name
                           ORDER BY seen_at DESC NULLS FIRST, cert_sha256 ASC NULLS LAST) = 1"""

TRIAGE_QUEUE_SQL = f"""WITH {SCORING_CTES},
latest AS (
  SELECT * FROM alert_rows
  QUALIFY row_number() OVER (PARTITION BY domain, brand_name
                             ORDER BY seen_at DESC NULLS FIRST, cert_sha256 ASC NULLS LAST) = 1
)
SELECT severity, attack_type, domain, brand_name, threat_score, issuer, seen_at,
       row_number() OVER (ORDER BY threat_score DESC, seen_at DESC NULLS FIRST,
                                   domain ASC, brand_name ASC) AS queue_rank
FROM latest"""
