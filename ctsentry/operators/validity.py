"""How long lookalike certificates are valid, and how soon they are seen.

A single name or issuer can hold a large part of all certificates. So running values
are worked out within days or spans of values, and only one row for each of these is
compared over the whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ctsentry.functions.ranking import global_rank
from ctsentry.functions.timeconv import ntz_to_epoch_seconds
from ctsentry.operators.scoring import SCORING_CTES


def _before(*keys: str, order: list[str]):
    return (Window.partitionBy(*keys).orderBy(*order)
                  .rowsBetween(Window.unboundedPreceding, -1))


def lookalike_coverage(alerts: DataFrame) -> DataFrame:
    """Periods in which each alerting name held a valid certificate; periods that touch are one.

    ``alerts`` has a row for every certificate of an alerting name, with ``not_before``
    and ``not_after``. Whether a name alerts depends on the name alone, so these are all
    of its certificates.
    """
    valid = (alerts.filter(F.col("not_before") <= F.col("not_after"))
                   .select("domain", "not_before", "not_after", "cert_sha256").distinct()
                   .withColumn("day", F.to_date("not_before")))
    days = (valid.groupBy("domain", "day").agg(F.max("not_after").alias("_to"))
                 .withColumn("_to", F.max("_to").over(_before("domain", order=["day"]))))
    order = ["not_before", "not_after", "cert_sha256"]
    reached = F.greatest("_to", F.max("not_after").over(_before("domain", "day", order=order)))
    rows = (valid.join(days, ["domain", "day"])
                 .withColumn("_first", F.when(F.col("not_before") <= reached, 0).otherwise(1)))
    earlier = (rows.groupBy("domain", "day").agg(F.sum("_first").alias("_n"))
                   .withColumn("_n", F.coalesce(F.sum("_n").over(_before("domain", order=["day"])),
                                                F.lit(0))))
    number = F.sum("_first").over(Window.partitionBy("domain", "day").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0))
    return (rows.withColumn("_number", number).join(earlier, ["domain", "day"])
                .groupBy("domain", (F.col("_number") + F.col("_n")).cast("int").alias("period_no"))
                .agg(F.min("not_before").alias("valid_from"), F.max("not_after").alias("valid_to"),
                     F.countDistinct("cert_sha256").alias("certificates")))


#: Seconds of delay that are counted together before the median is looked up among them.
DELAY_SPAN = 1 << 16


def issuer_response_time(silver: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per issuer, how long lookalike certificates were valid before a log first showed them.

    A certificate counts once, by its earliest sighting. The median is exact: delays are
    counted, first by span and then by value within the spans that hold the middle.
    """
    lookalikes = alerts.select("cert_sha256").filter(F.col("cert_sha256").isNotNull()).distinct()
    fields = ["seen_at", "not_before", "issuer"]
    first = F.min(F.struct(*[part for c in fields
                             for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c).alias(c))]))
    delay = ntz_to_epoch_seconds(F.col("_.seen_at")) - ntz_to_epoch_seconds(F.col("_.not_before"))
    certificates = (silver.join(lookalikes, "cert_sha256", "left_semi")
                          .groupBy("cert_sha256").agg(first.alias("_"))
                          .groupBy(F.col("_.issuer").alias("issuer"), delay.alias("delay"))
                          .agg(F.count(F.lit(1)).alias("n")))
    certificates = certificates.withColumn("span", F.floor(F.col("delay") / DELAY_SPAN))
    totals = certificates.groupBy("issuer").agg(
        F.sum("n").alias("certificates"),
        F.coalesce(F.sum(F.when(F.col("delay").isNotNull(), F.col("n"))), F.lit(0)).alias("timed"),
        F.max("delay").alias("max_seconds"))
    timed = certificates.filter(F.col("delay").isNotNull())
    spans = (timed.groupBy(F.col("issuer").alias("_issuer"), F.col("span").alias("_span"))
                  .agg(F.sum("n").alias("_n")))
    spans = spans.withColumns({
        "_before": F.coalesce(F.sum("_n").over(_before("_issuer", order=["_span"])), F.lit(0)),
        "_timed": F.sum("_n").over(Window.partitionBy("_issuer"))})
    low, high = F.floor((F.col("_timed") + 1) / 2), F.floor((F.col("_timed") + 2) / 2)
    spans = spans.filter((F.col("_before") < high) & (F.col("_before") + F.col("_n") >= low))
    start = F.col("_before") + F.coalesce(
        F.sum("n").over(_before("issuer", "span", order=["delay"])), F.lit(0))
    placed = (timed.join(spans, F.col("issuer").eqNullSafe(F.col("_issuer"))
                         & (F.col("span") == F.col("_span"))).withColumn("_start", start))
    holds = [((F.col("_start") < place) & (F.col("_start") + F.col("n") >= place)).cast("int")
             for place in (low, high)]
    medians = placed.groupBy("_issuer").agg(
        (F.sum(F.col("delay") * (holds[0] + holds[1])) / 2).cast("double").alias("median_seconds"))
    report = totals.join(medians, F.col("issuer").eqNullSafe(F.col("_issuer")), "left").select(
        "issuer", "certificates", "timed", "median_seconds", "max_seconds")
    return global_rank(report, [F.col("median_seconds").desc_nulls_last(),
                                F.col("issuer").asc_nulls_last()], "issuer_rank")


# Reference SQL (DuckDB).
LOOKALIKE_COVERAGE_SQL = f"""WITH {SCORING_CTES},
valid AS (
  SELECT domain, not_before, not_after, cert_sha256 FROM silver_rows
  WHERE domain IN (SELECT domain FROM alert_rows) AND not_before <= not_after
),
starts AS (
  SELECT *, coalesce(not_before > max(not_after) OVER (
              PARTITION BY domain ORDER BY not_before, not_after, cert_sha256
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS is_first
  FROM valid
),
numbered AS (
  SELECT *, CAST(sum(CASE WHEN is_first THEN 1 ELSE 0 END) OVER (
              PARTITION BY domain ORDER BY not_before, not_after, cert_sha256
              ROWS UNBOUNDED PRECEDING) AS INTEGER) AS period_no
  FROM starts
)
SELECT domain, period_no, min(not_before) AS valid_from, max(not_after) AS valid_to,
       count(DISTINCT cert_sha256) AS certificates
FROM numbered GROUP BY domain, period_no"""

ISSUER_RESPONSE_SQL = f"""WITH {SCORING_CTES},
first_seen AS (
  SELECT *, CAST(epoch(seen_at) - epoch(not_before) AS BIGINT) AS delay FROM silver_rows
  WHERE cert_sha256 IN (SELECT cert_sha256 FROM alert_rows)
  QUALIFY row_number() OVER (PARTITION BY cert_sha256 ORDER BY seen_at NULLS LAST,
                             not_before NULLS LAST, issuer NULLS LAST) = 1
),
report AS (
  SELECT issuer, count(*) AS certificates, count(delay) AS timed,
         median(delay) AS median_seconds, max(delay) AS max_seconds
  FROM first_seen GROUP BY issuer
)
SELECT *, row_number() OVER (ORDER BY median_seconds DESC NULLS LAST, issuer NULLS LAST)
            AS issuer_rank
FROM report"""
