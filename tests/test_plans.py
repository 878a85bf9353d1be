"""Physical plans have the shape the jobs are designed for."""

from ctsentry.plans import alerting, collector, pipeline


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_dedupe_limits_groups_before_the_shuffle(spark, sf001):
    plan = _plan(pipeline.silver_from_tables(spark, sf001))
    assert plan.count("WindowGroupLimit") == 2
    assert plan.count("Exchange hashpartitioning") == 1


def test_collector_decoding_does_not_shuffle_entries(spark, sf001):
    plan = _plan(collector.run_decode_certificates(spark, sf001))
    assert "Exchange" not in plan
    assert "MapInArrow" in plan or "PythonMapInArrow" in plan


def test_pair_features_without_similarity_run_no_python(spark, sf001):
    for job in (alerting.run_pair_edit_distance, alerting.run_pair_contains_brand,
                alerting.run_attack_type):
        assert "EvalPython" not in _plan(job(spark, sf001))


def test_entry_ranges_reach_the_scan(spark, sf001):
    plan = _plan(collector.run_ct_entries_scan(spark, sf001))
    pushed = plan[plan.index("PushedFilters"):]
    assert "EqualTo(log_url" in pushed and "GreaterThanOrEqual(entry_index" in pushed
