"""Epoch conversions and day boundaries do not depend on the session time zone."""

from compare import assert_same, duck
from ctsentry.operators import reports, silver
from ctsentry.plans import alerting, reporting


def test_results_are_the_same_in_another_session_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(alerting.run_dedupe_domains(spark, sf001), duck(sf001), silver.SILVER_ROWS_SQL)
        assert_same(reporting.run_alerts_daily_by_brand(spark, sf001), duck(sf001),
                    reports.ALERTS_DAILY_BY_BRAND_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
