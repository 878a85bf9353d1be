"""Scoring against a brute-force version of the rules, on names built here."""

import random

import pytest
from pyspark.sql import functions as F

from brute import parts, score
from ctsentry import schemas
from ctsentry.functions.similarity import jaro_winkler, jaro_winkler_value
from ctsentry.operators import scoring, silver, triage

# Invented brands and terms for the test.
BRANDS = [("Kestrel Pay", "kestrelpay", ["kestrelpay.com"]),
          ("Fintaro", "fintaro", ["fintaro.io", "app.fintaro"]),
          ("Banque Vérany", "banqueverany", ["banqueverany.fr"])]
TERMS = ["login", "secure", "auth", "banque", "espace-client"]

NAMES = [
    "kestre1pay.com", "login.kestre1pay.com", "kestrelpay-secure.net", "kestrelpaysecure.com",
    "kestrelpay.co.uk", "notkestrelpay.com", "fintrao.com", "f1ntaro.io", "secure.f1ntar0.app",
    "fintaro.evil.io", "fin-taro.com", "banque-verany.com", "banqueverany.fr.evil.io",
    "*.*.Example.COM", "*.com", "xn--fntaro-3ve.com", "kestrelparn.com", "author.kestrelpay.net",
    "fιntaro.com", "crеditsolane.com", "a", "", "-", "x..y", "kestrelpay.com",
]


def _silver_frame(spark, names):
    rows = []
    for i, name in enumerate(names):
        domain, wild, sld, tld, norm = parts(name)
        rows.append((f"{i:064x}", domain, sld, tld, norm, wild, "Made-up CA", None, None, None,
                     "log"))
    return spark.createDataFrame(rows, "cert_sha256 string, domain string, registered_sld string, "
                                 "tld string, sld_norm string, is_wildcard boolean, issuer string, "
                                 "not_before timestamp_ntz, not_after timestamp_ntz, "
                                 "seen_at timestamp_ntz, ct_log string")


def _dims(spark):
    brands = spark.createDataFrame([(n, t, l, [t]) for n, t, l in BRANDS],
                                   "brand_name string, brand_token string, "
                                   "legit_domains array<string>, keywords array<string>")
    terms = spark.createDataFrame([(t,) for t in TERMS], "term string")
    return brands, terms


def _random_names(n=300):
    random.seed(7)
    pieces = ["kestrel", "pay", "kestre1", "fin", "taro", "f1n", "banque", "verany", "login",
              "secure", "-", "rn", "0", "1", "x", "auth"]
    out = []
    for _ in range(n):
        label = "".join(random.choice(pieces) for _ in range(random.randint(1, 4)))
        sub = random.choice(["", "www.", "*.", "login.", "*.*."])
        out.append(f"{sub}{label}.{random.choice(['com', 'io', 'co.uk', 'fr'])}")
    return out


@pytest.mark.parametrize("names", [NAMES, _random_names()], ids=["edge", "random"])
def test_scored_pairs_match_brute_force(spark, names):
    brands, terms = _dims(spark)
    got = {(r.domain, r.brand_name): r for r in
           scoring.scored_pairs(_silver_frame(spark, names), brands, terms).collect()}
    for name in names:
        domain, _, sld, _, norm = parts(name)
        for brand, token, _ in BRANDS:
            want = score(domain, sld, norm, token, TERMS)
            row = got[(domain, brand)]
            for key in ("contains_brand", "has_combo_term", "edit_dist", "jw_sim",
                        "threat_score", "attack_type", "severity"):
                assert row[key] == want[key], (name, brand, key, row[key], want[key])


@pytest.mark.parametrize("names", [NAMES, _random_names()], ids=["edge", "random"])
def test_pruned_alerts_equal_unpruned_gate(spark, names):
    brands, terms = _dims(spark)
    rows = _silver_frame(spark, names)
    pruned = {(r.domain, r.brand_name, r.threat_score)
              for r in scoring.alerts(rows, brands, terms).collect()}
    full = {(r.domain, r.brand_name, r.threat_score)
            for r in scoring.scored_pairs(rows, brands, terms).filter("_passes").collect()}
    assert pruned == full
    brute = set()
    for name in names:
        domain, _, sld, _, norm = parts(name)
        for brand, token, _ in BRANDS:
            s = score(domain, sld, norm, token, TERMS)
            if s["alert"]:
                brute.add((domain, brand, s["threat_score"]))
    assert pruned == brute


def test_jaro_winkler_examples(spark):
    pairs = [("fintaro", "fintrao", 97), ("lumiobank", "lumoibank", 97),
             ("nordivebnk", "nordivebank", 98), ("kestrelpaysecure", "kestrelpay", 92),
             ("kestrelpaysecureauth", "kestrelpay", 90), ("fenlo", "fintaro", 67),
             ("martha", "marhta", 96), ("dwayne", "duane", 84), ("dixon", "dicksonx", 81),
             ("", "kestrelpay", 0)]
    df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "s string, u string")
    got = [r.jw for r in df.select(jaro_winkler("s", "u").alias("jw")).collect()]
    assert got == [e for _, _, e in pairs]
    assert [jaro_winkler_value(a, b) for a, b, _ in pairs] == [e for _, _, e in pairs]


def test_severity_boundaries(spark):
    cfg = scoring.DEFAULT_SETTINGS.scoring
    df = spark.createDataFrame([(85,), (84,), (70,), (69,), (None,)], "s int")
    got = [r.v for r in df.select(scoring.severity(cfg, F.col("s")).alias("v")).collect()]
    assert got == ["CRITICAL", "HIGH", "HIGH", "MEDIUM", "MEDIUM"]


def test_latest_alert_prefers_null_seen_then_smaller_fingerprint(spark):
    rows = [("x.com", "B", "bb", "2026-07-01 00:00:00"), ("x.com", "B", "aa", "2026-07-01 00:00:00"),
            ("x.com", "B", "cc", None), ("y.com", "B", None, "2026-07-02 00:00:00"),
            ("y.com", "B", "zz", "2026-07-02 00:00:00")]
    df = spark.createDataFrame(rows, "domain string, brand_name string, cert_sha256 string, "
                               "seen string").withColumn("seen_at", F.col("seen").cast("timestamp_ntz"))
    for c in ("issuer", "tld", "attack_type", "severity"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    for c in ("edit_dist", "jw_sim", "threat_score"):
        df = df.withColumn(c, F.lit(1))
    df = df.withColumn("not_before", F.col("seen_at")).withColumn("scored_at", F.current_timestamp())
    got = {(r.domain, r.cert_sha256) for r in triage.latest_alerts(df).collect()}
    assert got == {("x.com", "cc"), ("y.com", "zz")}


def test_combo_term_matches_inside_words(spark):
    df = spark.createDataFrame([("author.example",), ("plain.example",)], "domain string")
    got = [r.v for r in df.select(scoring.combo_term_flag(F.col("domain"), ["auth"]).alias("v"))
           .collect()]
    assert got == [True, False]


def test_silver_fold_keeps_hyphen_and_underscore(spark):
    df = spark.createDataFrame([("cred1t_s0lane-rn",)], "registered_sld string")
    assert silver.homoglyph_fold(df).first().sld_norm == "credlt_solane-m"


def test_alerts_are_compared_in_batches(spark):
    # Made-up name for the test.
    brands = spark.createDataFrame([("Fintaro", "fintaro", [], [])], schemas.BRANDS)
    terms = spark.createDataFrame([("login",)], schemas.COMBO_TERMS)
    row = spark.createDataFrame([("login.fintrao.com", "fintrao", "fintrao", "com")],
                                "domain string, registered_sld string, sld_norm string, tld string")
    row = row.select("*", *[F.lit(None).cast(schemas.SILVER[c].dataType).alias(c) for c in (
        "cert_sha256", "issuer", "seen_at", "not_before")])
    alerts = scoring.alerts(row, brands, terms)
    assert "ArrowEvalPython" in alerts._jdf.queryExecution().executedPlan().toString()
    assert [(r.edit_dist, r.jw_sim, r.threat_score) for r in alerts.collect()] == [(2, 97, 70)]
