"""Access policies, TLP labels and the partner export."""

import os

import pytest
from pyspark.sql import functions as F

from ctsentry.operators import governance


def _alerts(spark):
    rows = [("a.example", "B", "aa", "CRITICAL", 90), ("b.example", "B", None, "HIGH", 75),
            ("c.example", "B", "cc", "MEDIUM", 60), ("d.example", "B", "dd", "critical", 99)]
    df = spark.createDataFrame(rows, "domain string, brand_name string, cert_sha256 string, "
                               "severity string, threat_score int")
    return (df.withColumn("attack_type", F.lit("TYPOSQUATTING"))
              .withColumn("seen_at", F.lit(None).cast("timestamp_ntz")))


@pytest.mark.parametrize("role", ["ADMIN", "ENGINEER", "ANALYST"])
def test_privileged_roles_see_everything(spark, role):
    df = _alerts(spark)
    assert governance.alerts_for_role(df, role).collect() == df.collect()


@pytest.mark.parametrize("role", ["PARTNER", "analyst", "UNKNOWN", None])
def test_other_roles_see_confirmed_rows_masked(spark, role):
    rows = governance.alerts_for_role(_alerts(spark), role).collect()
    assert sorted(r.domain for r in rows) == ["a.example", "b.example"]
    assert {r.cert_sha256 for r in rows} == {"***MASKED***"}


def test_ioc_feed_has_six_public_columns(spark):
    feed = governance.ioc_feed(_alerts(spark))
    assert feed.columns == ["domain", "brand_name", "attack_type", "threat_score", "severity",
                            "seen_at"]
    assert feed.count() == 2


@pytest.mark.parametrize("level", ["BLUE", "amber", None, ""])
def test_unknown_tlp_levels_fail(spark, level):
    with pytest.raises(ValueError):
        governance.tlp_label(_alerts(spark), level)


def test_partner_export_is_labelled_and_rejects_before_writing(spark, tmp_path):
    path = str(tmp_path / "feed")
    with pytest.raises(ValueError):
        governance.partner_export(_alerts(spark), path, "BLUE")
    assert not os.path.exists(path)
    out = governance.partner_export(_alerts(spark), path, "RED")
    assert {r.tlp for r in out.collect()} == {"RED"}
    assert out.schema["domain"].metadata == {"tlp": "RED"}
    assert "cert_sha256" not in out.columns and out.count() == 2
