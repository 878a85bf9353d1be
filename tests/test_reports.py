"""Approximate reports against exact answers on the stored tables."""

import bisect

from pyspark.sql import functions as F

from ctsentry.operators import reports
from ctsentry.plans import pipeline


def test_distinct_names_per_day_within_bounds(spark, sf01):
    silver = pipeline.silver_from_tables(spark, sf01)
    got = {r.seen_day: r.names for r in reports.approx_distinct_names_daily(silver).collect()}
    exact = {r.d: r.n for r in silver.filter("seen_at IS NOT NULL")
             .groupBy(F.to_date("seen_at").alias("d"))
             .agg(F.countDistinct("domain").alias("n")).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        if n < 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


def test_distinct_names_are_exact_when_few_and_close_when_many(spark):
    rows = spark.range(200000).select(
        F.when(F.col("id") < 100, F.timestamp_seconds(F.lit(0)))
         .when(F.col("id") < 199990, F.timestamp_seconds(F.lit(86400))).alias("seen_at"),
        F.when(F.col("id") == 0, "").otherwise(F.col("id").cast("string")).alias("domain"))
    few, many = [r.names for r in reports.approx_distinct_names_daily(rows.union(rows))
                 .orderBy("seen_day").collect()]
    assert few == 100 and abs(many - 199890) < 0.05 * 199890


def test_score_quantiles_within_one_percent_rank(spark, sf01):
    alerts = pipeline.alerts_from_tables(spark, sf01)
    got = {r.brand_name: r for r in reports.approx_score_quantiles(alerts).collect()}
    scores = {}
    for r in alerts.select("brand_name", "threat_score").collect():
        scores.setdefault(r.brand_name, []).append(r.threat_score)
    assert set(got) == set(scores)
    for brand, values in scores.items():
        values.sort()
        n = len(values)
        assert got[brand].alert_rows == n
        for q, v in ((0.5, got[brand].p50), (0.9, got[brand].p90), (0.99, got[brand].p99)):
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            assert lo <= (q + 0.01) * n and hi >= (q - 0.01) * n, (brand, q, v)
