"""RAW and SILVER edge cases on staged lines built here (all content made up)."""

import datetime as dt
import json

from pyspark.sql import functions as F

from ctsentry.functions.text import prefilter_normalize
from ctsentry.operators import silver
from ctsentry.sources import stores


def _lines(spark, docs):
    rows = [("f1.jsonl.gz", d if isinstance(d, str) else json.dumps(d)) for d in docs]
    return spark.createDataFrame(rows, "file_name string, line string")


def _msg(names, sha="a" * 64, seen=1782891304.156, log="Made-up Log", issuer="Made-up CA",
         not_before=1782888745):
    leaf = {"sha256": sha, "issuer": {"O": issuer}, "not_before": not_before,
            "not_after": 1790664745}
    if names is not ...:
        leaf["all_domains"] = names
    return {"message_type": "certificate_update",
            "data": {"leaf_cert": leaf, "seen": seen, "source": {"name": log}}}


def _silver(spark, docs):
    return silver.silver_refresh(silver.raw_load(_lines(spark, docs))).collect()


def test_wildcards_and_case(spark):
    rows = _silver(spark, [_msg(["*.*.Example.COM", "*.com"])])
    got = {r.domain: (r.is_wildcard, r.registered_sld, r.tld) for r in rows}
    assert got == {"example.com": (True, "example", "com"), "com": (True, "", "com")}


def test_wildcard_and_bare_name_on_one_certificate_keep_the_wildcard(spark):
    rows = _silver(spark, [_msg(["x.example", "*.x.example"])])
    assert [(r.domain, r.is_wildcard) for r in rows] == [("x.example", True)]


def test_missing_empty_or_null_names_give_no_rows(spark):
    assert _silver(spark, [_msg([]), _msg(None), _msg(...), _msg("notalist")]) == []


def test_seen_rounds_half_up_and_text_times_are_null(spark):
    rows = _silver(spark, [_msg(["a.example"], seen=1700000000.5, not_before="abc")])
    assert rows[0].seen_at == dt.datetime(2023, 11, 14, 22, 13, 21)
    assert rows[0].not_before is None


def test_invalid_lines_are_skipped_and_values_of_any_kind_are_loaded(spark):
    raw = silver.raw_load(_lines(spark, ["", "garbage", '{"truncated": ', "[1,2,3]", "null",
                                         json.dumps({"message_type": "heartbeat"})])).collect()
    assert len(raw) == 3


def test_a_line_is_one_whole_value(spark):
    # Deliberately corrupted lines, made up for the test.
    broken = ['{"a": 1} {"b": 2}', "1, 2", "1]", '1], "x"', '1, "x"]', '{"a": 1}, "b": 2', "1}", "1,"]
    assert silver.raw_load(_lines(spark, broken)).count() == 0
    whole = [' {"a": [1, "]"], "a": 2} ', '"]"', "null", "[]"]
    raw = silver.raw_load(_lines(spark, whole)).select(F.to_json("v").alias("v"))
    assert [r.v for r in raw.collect()] == ['{"a":2}', '"]"', "null", "[]"]


def test_a_line_is_parsed_once(spark):
    plan = silver.raw_load(_lines(spark, [_msg(["a.example"])]))._jdf.queryExecution()
    assert plan.optimizedPlan().toString().lower().count("parsejson(") == 1


def test_quarantine_reasons(spark):
    lines = _lines(spark, ["", "garbage", "[1,2,3]", _msg([]), _msg(...), _msg(["a.example"])])
    got = sorted(r.reason for r in silver.raw_quarantine(lines).collect())
    assert got == ["invalid_json", "invalid_json", "no_names", "no_names", "not_object"]


def test_earliest_sighting_wins_within_the_batch(spark):
    rows = _silver(spark, [_msg(["a.example"], seen=1782900000, log="B"),
                           _msg(["a.example"], seen=1782800000, log="C"),
                           _msg(["a.example"], seen=1782800000, log="A"),
                           _msg(["a.example"], seen=None, log="0")])
    assert [(r.ct_log, r.seen_at.year) for r in rows] == [("A", 2026)]


def test_null_fingerprints_form_one_group(spark):
    rows = _silver(spark, [_msg(["a.example"], sha=None, log="B"),
                           _msg(["a.example"], sha=None, log="A")])
    assert [(r.cert_sha256, r.ct_log) for r in rows] == [(None, "A")]


def test_non_ascii_names_are_lowered_with_unicode_rules(spark):
    rows = _silver(spark, [_msg(["CRЕDITSOLANE.COM"])])
    assert rows[0].domain == "crеditsolane.com"


def test_collector_normal_form(spark):
    df = spark.createDataFrame([("R-N.example",), ("Kestre1Pay.com",), ("rnrn",)], "n string")
    got = [r.v for r in df.select(prefilter_normalize(F.col("n")).alias("v")).collect()]
    assert got == ["rn.example", "kestrelpay.com", "mm"]


def test_raw_rerun_skips_loaded_files(spark, tmp_path):
    path = str(tmp_path / "raw")
    lines = _lines(spark, [_msg(["a.example"]), "garbage"])
    stores.append_raw(silver.raw_load(lines), path)
    stores.append_raw(silver.raw_load(lines), path)
    assert stores.read_raw(spark, path).count() == 1


def test_numbers_beyond_any_time_give_null(spark):
    # made-up messages with times no calendar holds
    lines = [json.dumps({"data": {"seen": 1}}).replace("1", n)
             for n in ("1e20", "99999999999999999999", "9223372036854775808", "1e300", "1700000000")]
    raw = silver.raw_load(spark.createDataFrame([("f", x) for x in lines],
                                                "file_name string, line string"))
    seen = [r.seen_at for r in silver.extract_fields(raw).collect()]
    assert seen[:4] == [None] * 4 and str(seen[4]) == "2023-11-14 22:13:20"


def test_a_line_is_exactly_one_json_value(spark):
    # made-up lines
    bad = ['{"a":1}{"b":2}', "1 2", "true false", '{"a":1} x', "1],[2", '1},{"value":2', "1, 2",
           "", "  ", "{", "1,"]
    good = ['{"a":1,"a":2}', ' {"a": [1, 2]} ', "1", "[1, 2]", "null", '"x"', "[]"]
    lines = spark.createDataFrame([("f", x) for x in bad + good], "file_name string, line string")
    assert silver.raw_load(lines).count() == len(good)
    rejected = silver.raw_quarantine(lines).filter("reason = 'invalid_json'")
    assert sorted(r.line for r in rejected.collect()) == sorted(bad)
