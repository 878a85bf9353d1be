"""The stored alert table follows SILVER and the brands, and only what changed is scored again."""

from pyspark.sql import functions as F

from ctsentry import schemas
from ctsentry.operators import scoring, whitelist
from ctsentry.plans import pipeline, refresh
from ctsentry.sources import batches, tables

COLUMNS = [c for c in schemas.ALERT_COLUMNS if c != "scored_at"]


def _same(a, b, columns=COLUMNS):
    a, b = a.select(columns), b.select(columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _scored(rows, brands, terms):
    return scoring.alerts(whitelist.drop_whitelisted(rows, whitelist.legit_domains(brands)),
                          brands, terms)


def test_late_and_removed_rows(spark, sf001, tmp_path):
    store = str(tmp_path / "alerts")
    brands, terms = tables.brands(spark, sf001), tables.combo_terms(spark, sf001)
    whole = pipeline.silver_from_tables(spark, sf001).checkpoint()
    alerting = _scored(whole, brands, terms).select("cert_sha256", "domain").dropna().first()
    one = (F.col("cert_sha256") == alerting.cert_sha256) & (F.col("domain") == alerting.domain)
    without = whole.filter(~F.coalesce(one, F.lit(False)))

    first = refresh.refresh_alerts(spark, store, without, brands, terms)
    assert _same(first, _scored(without, brands, terms)) and first.filter(one).count() == 0
    # the row comes late: it was loaded before all others
    late = whole.withColumn("loaded_at", F.lit("2020-01-01").cast("timestamp_ntz"))
    second = refresh.refresh_alerts(spark, store, late, brands, terms)
    assert _same(second, _scored(whole, brands, terms))
    assert len(batches.child_names(spark, f"{store}/alerts-2")) == 1  # one bucket was scored
    third = refresh.refresh_alerts(spark, store, without, brands, terms)
    assert third.filter(one).count() == 0 and _same(third, first)
    refresh.refresh_alerts(spark, store, without, brands, terms)
    assert not batches.exists(spark, f"{store}/alerts-4")  # nothing had changed


def test_rows_of_a_new_day_leave_earlier_days_alone(spark, tmp_path):
    # Made-up brand and names for the test.
    brands = spark.createDataFrame([("Fintaro", "fintaro", [], [])], schemas.BRANDS)
    terms = spark.createDataFrame([("login",)], schemas.COMBO_TERMS)
    rows = spark.range(400).select(
        F.sha2(F.col("id").cast("string"), 256).alias("cert_sha256"),
        F.concat(F.lit("login"), "id", F.lit(".fintaro.net")).alias("domain"),
        F.lit("fintaro").alias("registered_sld"), F.lit("fintaro").alias("sld_norm"),
        F.timestamp_add("DAY", (F.col("id") / 100).cast("int"),
                        F.lit("2026-08-30 12:00:00").cast("timestamp_ntz")).alias("seen_at"))
    rows = rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(
        f.dataType).alias(f.name) for f in schemas.SILVER])
    store = str(tmp_path / "alerts")
    refresh.refresh_alerts(spark, store, rows.filter("seen_at < '2026-09-02'"), brands, terms)
    whole = refresh.refresh_alerts(spark, store, rows, brands, terms)
    assert _same(whole, _scored(rows, brands, terms)) and whole.count() == 400
    assert spark.read.parquet(f"{store}/alerts-2").count() == 100  # only the new day was scored


def test_retractions_have_reasons(spark, tmp_path):
    # Made-up brands, terms and names for the test.
    before = [("Kestrel Pay", "kestrelpay", ["kestrelpay.com"]), ("Fintaro", "fintaro", []),
              ("Lumio", "lumiobank", [])]
    after = [("Kestrel Pay", "kestrelpay", ["kestrelpay.com", "kestre1pay.com"]),
             ("Fintaro", "fintarogroup", [])]
    names = ["login.kestre1pay.com", "login.kestre1pay.net", "login.fintaro.net",
             "login.lumiobank.net", "login.lumiobank.kestre1pay.com"]
    rows = spark.createDataFrame(
        [(f"{i}" if i else None, n, n.split(".")[-2], n.split(".")[-1]) for i, n in
         enumerate(names)], "cert_sha256 string, domain string, registered_sld string, tld string")
    rows = rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(
        f.dataType).alias(f.name) for f in schemas.SILVER]).withColumn("sld_norm", F.regexp_replace(
            "registered_sld", "1", "l"))
    terms = spark.createDataFrame([("login",)], schemas.COMBO_TERMS)
    first, second = (spark.createDataFrame([(*b, []) for b in brands], schemas.BRANDS)
                     for brands in (before, after))
    store = str(tmp_path / "alerts")
    refresh.refresh_alerts(spark, store, rows, first, terms)
    gone = refresh.retract_alerts(spark, store, rows, second, terms)
    assert {(r.domain, r.brand_name, r.reason) for r in gone.collect()} == {
        ("login.kestre1pay.com", "Kestrel Pay", "whitelisted"),
        ("login.fintaro.net", "Fintaro", "below_threshold"),
        ("login.lumiobank.net", "Lumio", "brand_removed"),
        ("login.lumiobank.kestre1pay.com", "Lumio", "brand_removed"),
        ("login.lumiobank.kestre1pay.com", "Kestrel Pay", "whitelisted")}
    assert [r.domain for r in refresh.read_alerts(spark, store).collect()] == [
        "login.kestre1pay.net"]
    assert refresh.retract_alerts(spark, store, rows, second, terms).count() == 0
