"""Monitoring and audit reports over SILVER and the alert table.

All are grouped aggregations: Spark combines each group partially on the map
side before the shuffle, so a hot name or brand moves as one row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ctsentry import schemas
from ctsentry.config import DEFAULT_SETTINGS, Settings
from ctsentry.functions.ranking import top_k
from ctsentry.functions.timeconv import ntz_to_epoch_seconds
from ctsentry.operators.scoring import SCORING_CTES
from ctsentry.operators.silver import SILVER_CTES


def alerts_daily_by_brand(alerts: DataFrame) -> DataFrame:
    """Daily alert volume per brand, attack type and severity."""
    return (alerts.withColumn("seen_day", F.to_date("seen_at"))
                  .groupBy("seen_day", "brand_name", "attack_type", "severity")
                  .agg(F.count(F.lit(1)).alias("alert_rows"),
                       F.countDistinct("domain").alias("domains"),
                       F.countDistinct("cert_sha256").alias("certificates")))


def brand_exposure_daily(alerts: DataFrame) -> DataFrame:
    """Per brand and UTC day seen: how many lookalike names, certificates and
    issuers alerted, the worst score, and how many rows were confirmed
    (critical or high), for brand owners tracking campaigns against them."""
    return (alerts.withColumn("seen_day", F.to_date("seen_at"))
                  .groupBy("brand_name", "seen_day")
                  .agg(F.countDistinct("domain").alias("domains"),
                       F.countDistinct("cert_sha256").alias("certificates"),
                       F.countDistinct("issuer").alias("issuers"),
                       F.max("threat_score").cast("int").alias("max_score"),
                       F.count_if(F.col("severity").isin("CRITICAL", "HIGH")).alias("confirmed")))


def domain_history(silver: DataFrame) -> DataFrame:
    """Per stored name: first and last sighting, certificates, logs, rows, wildcard use."""
    return (silver.groupBy("domain")
                  .agg(F.min("seen_at").alias("first_seen"),
                       F.max("seen_at").alias("last_seen"),
                       F.countDistinct("cert_sha256").alias("certificates"),
                       F.countDistinct("ct_log").alias("logs"),
                       F.count(F.lit(1)).alias("silver_rows"),
                       F.coalesce(F.bool_or("is_wildcard"), F.lit(False)).alias("ever_wildcard")))


def issuer_abuse_report(latest: DataFrame) -> DataFrame:
    """Per issuer (null is its own group) of the latest alerts: volume, reach, worst score."""
    return (latest.groupBy("issuer")
                  .agg(F.count(F.lit(1)).alias("alerts"),
                       F.countDistinct("domain").alias("domains"),
                       F.countDistinct("brand_name").alias("brands"),
                       F.count_if(F.col("severity") == "CRITICAL").alias("critical"),
                       F.max("threat_score").cast("int").alias("max_score")))


def new_alert_domains(alerts: DataFrame, since: str | dt.date = "2026-09-24") -> DataFrame:
    """(domain, brand) pairs whose first alerting sighting is on or after ``since`` (UTC day)."""
    since_ts = F.lit(str(since)).cast("date").cast("timestamp_ntz")
    grouped = alerts.groupBy("domain", "brand_name").agg(
        F.min("seen_at").alias("first_seen"),
        F.max("threat_score").cast("int").alias("max_score"),
        F.countDistinct("cert_sha256").alias("certificates"))
    return grouped.filter(F.col("first_seen") >= since_ts)


def top_alert_domains(alerts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` names with the most distinct alerting certificates (any brand)."""
    per_domain = alerts.groupBy("domain").agg(
        F.countDistinct("cert_sha256").alias("certificates"),
        F.max("threat_score").cast("int").alias("max_score"))
    order = [F.col("certificates").desc(), F.col("max_score").desc_nulls_last(),
             F.col("domain").asc_nulls_last()]
    return (top_k(per_domain, order, k, "domain_rank")
            .withColumn("domain_rank", F.col("domain_rank").cast("int")))


def approx_distinct_names_daily(silver: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Approximate distinct names per UTC day, in one pass.

    A Theta sketch keeps up to ``2 ** log2_entries`` name hashes of a day: up to
    there the count is exact, beyond it the standard error is under 1%.
    """
    # a sketch skips empty strings, so each name goes in behind a dot
    names = F.theta_sketch_agg(F.concat(F.lit("."), F.col("domain")), log2_entries)
    return (silver.filter(F.col("seen_at").isNotNull())
                  .groupBy(F.to_date("seen_at").alias("seen_day"))
                  .agg(F.theta_sketch_estimate(names).cast("bigint").alias("names")))


def approx_score_quantiles(alerts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 threat score per brand (rank error 1 / accuracy)."""
    q = F.percentile_approx("threat_score", [0.5, 0.9, 0.99], accuracy)
    return (alerts.groupBy("brand_name")
                  .agg(F.count(F.lit(1)).alias("alert_rows"), q.alias("_q"))
                  .select("brand_name", "alert_rows",
                          F.col("_q")[0].cast("int").alias("p50"),
                          F.col("_q")[1].cast("int").alias("p90"),
                          F.col("_q")[2].cast("int").alias("p99")))


def threshold_review(pairs: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per brand and score, how many rows and names would alert with that score as the threshold.

    ``pairs`` are all scored pairs. A name counts from its best score down, so counts of
    names add up; a brand has one row for each score, 101 at most.
    """
    cfg = settings.scoring
    near = (F.col("contains_brand") | (F.col("edit_dist") <= cfg.typo_max_dist)
            | (F.col("jw_sim") >= cfg.similarity_min))
    names = (pairs.filter(near).groupBy("brand_name", "domain", "threat_score")
                  .agg(F.count(F.lit(1)).alias("n")))
    best = F.max("threat_score").over(Window.partitionBy("brand_name", "domain"))
    scores = (names.withColumn("best", best).groupBy("brand_name", "threat_score")
                   .agg(F.sum("n").alias("n"),
                        F.count_if(F.col("threat_score") == F.col("best")).alias("names")))
    above = (Window.partitionBy("brand_name").orderBy(F.col("threat_score").desc())
                   .rowsBetween(Window.unboundedPreceding, 0))
    return scores.select("brand_name", F.col("threat_score").alias("threshold"),
                         F.sum("n").over(above).alias("alert_rows"),
                         F.sum("names").over(above).alias("domains"))


def silver_cross_batch_duplicates(stream_silver: DataFrame) -> DataFrame:
    """(cert_sha256, domain) keys stored more than once across micro-batches."""
    grouped = stream_silver.groupBy("cert_sha256", "domain").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("file_name").alias("files"),
        F.min("seen_at").alias("_first"), F.max("seen_at").alias("_last"))
    spread = F.coalesce(
        ntz_to_epoch_seconds(F.col("_last")) - ntz_to_epoch_seconds(F.col("_first")), F.lit(0))
    return (grouped.filter(F.col("copies") > 1)
                   .select("cert_sha256", "domain", "copies", "files",
                           spread.cast("bigint").alias("seen_spread_s")))


def domain_search(silver: DataFrame, text: str = "kestrelpay",
                  first_day: str | dt.date | None = None,
                  last_day: str | dt.date | None = None) -> DataFrame:
    """Stored names containing ``text`` (lower-cased), optionally within UTC days of seen_at.

    On a table laid out by ``seen_date`` the day bounds also prune partitions.
    """
    needle = text.lower()
    cond = F.contains(F.col("domain"), F.lit(needle))
    if first_day is not None:
        start = F.lit(str(first_day)).cast("date")
        cond = cond & (F.col("seen_at") >= start.cast("timestamp_ntz"))
        if "seen_date" in silver.columns:
            cond = cond & (F.col("seen_date") >= start)
    if last_day is not None:
        end = F.lit(str(last_day)).cast("date")
        cond = cond & (F.col("seen_at") < F.date_add(end, 1).cast("timestamp_ntz"))
        if "seen_date" in silver.columns:
            cond = cond & (F.col("seen_date") <= end)
    return silver.filter(cond).select(*schemas.SILVER_COLUMNS)


# Reference SQL (DuckDB).
ALERTS_DAILY_BY_BRAND_SQL = f"""WITH {SCORING_CTES}
SELECT CAST(seen_at AS DATE) AS seen_day, brand_name, attack_type, severity,
       count(*) AS alert_rows, count(DISTINCT domain) AS domains,
       count(DISTINCT cert_sha256) AS certificates
FROM alert_rows GROUP BY ALL"""

BRAND_EXPOSURE_DAILY_SQL = f"""WITH {SCORING_CTES}
SELECT brand_name, CAST(seen_at AS DATE) AS seen_day, count(DISTINCT domain) AS domains,
       count(DISTINCT cert_sha256) AS certificates, count(DISTINCT issuer) AS issuers,
       max(threat_score) AS max_score,
       count_if(severity IN ('CRITICAL', 'HIGH')) AS confirmed
FROM alert_rows GROUP BY ALL"""

DOMAIN_HISTORY_SQL = f"""WITH {SILVER_CTES}
SELECT domain, min(seen_at) AS first_seen, max(seen_at) AS last_seen,
       count(DISTINCT cert_sha256) AS certificates, count(DISTINCT ct_log) AS logs,
       count(*) AS silver_rows, coalesce(bool_or(is_wildcard), false) AS ever_wildcard
FROM silver_rows GROUP BY domain"""

ISSUER_ABUSE_SQL = f"""WITH {SCORING_CTES},
latest AS (
  SELECT * FROM alert_rows
  QUALIFY row_number() OVER (PARTITION BY domain, brand_name
                             ORDER BY seen_at DESC NULLS FIRST, cert_sha256 ASC NULLS LAST) = 1
)
SELECT issuer, count(*) AS alerts, count(DISTINCT domain) AS domains,
       count(DISTINCT brand_name) AS brands, count_if(severity = 'CRITICAL') AS critical,
       max(threat_score) AS max_score
FROM latest GROUP BY issuer"""

NEW_ALERT_DOMAINS_SQL = f"""WITH {SCORING_CTES}
SELECT domain, brand_name, min(seen_at) AS first_seen, max(threat_score) AS max_score,
       count(DISTINCT cert_sha256) AS certificates
FROM alert_rows GROUP BY domain, brand_name
HAVING min(seen_at) >= TIMESTAMP '2026-09-24 00:00:00'"""

TOP_ALERT_DOMAINS_SQL = f"""WITH {SCORING_CTES}
SELECT domain, certificates, max_score,
       CAST(row_number() OVER (ORDER BY certificates DESC, max_score DESC, domain) AS INTEGER)
         AS domain_rank
FROM (SELECT domain, count(DISTINCT cert_sha256) AS certificates, max(threat_score) AS max_score
      FROM alert_rows GROUP BY domain)
QUALIFY domain_rank <= 20"""

CROSS_BATCH_DUPLICATES_SQL = f"""WITH {SILVER_CTES},
per_file AS (
  SELECT * FROM folded_names
  QUALIFY row_number() OVER (PARTITION BY file_name, cert_sha256, domain
                             ORDER BY seen_at ASC NULLS LAST, is_wildcard DESC,
                                      ct_log ASC NULLS LAST) = 1
)
SELECT cert_sha256, domain, count(*) AS copies, count(DISTINCT file_name) AS files,
       coalesce(CAST(epoch(max(seen_at)) - epoch(min(seen_at)) AS BIGINT), 0) AS seen_spread_s
FROM per_file GROUP BY cert_sha256, domain HAVING count(*) > 1"""

DOMAIN_SEARCH_SQL = f"""WITH {SILVER_CTES}
SELECT * FROM silver_rows WHERE contains(domain, 'kestrelpay')"""

_REVIEWED = DEFAULT_SETTINGS.scoring
THRESHOLD_REVIEW_SQL = f"""WITH {SCORING_CTES},
near AS (
  SELECT * FROM scored_pairs
  WHERE contains_brand OR edit_dist <= {_REVIEWED.typo_max_dist}
     OR jw_sim >= {_REVIEWED.similarity_min}
),
thresholds AS (SELECT DISTINCT brand_name, threat_score AS threshold FROM near)
SELECT t.brand_name, threshold, count(*) AS alert_rows, count(DISTINCT domain) AS domains
FROM thresholds t JOIN near n ON n.brand_name = t.brand_name AND threat_score >= threshold
GROUP BY t.brand_name, threshold"""
