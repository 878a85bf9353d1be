"""The batch collector cycle: one failing log keeps its offset, the others advance."""

import pytest
from pyspark.sql import functions as F

from ctsentry.config import CollectorConfig, Settings
from ctsentry.plans import collector


def test_failing_log_keeps_its_offset(spark, sf001, tmp_path, monkeypatch):
    logs = collector.followed_log_positions(spark, sf001)
    broken = logs[0]["url"]
    real = collector._collect_log

    def flaky(spark_, tables_dir, log, tokens, paths, settings):
        if log["url"] == broken:
            raise RuntimeError("made-up transport failure")
        return real(spark_, tables_dir, log, tokens, paths, settings)

    monkeypatch.setattr(collector, "_collect_log", flaky)
    paths = collector.collect_once(spark, sf001, str(tmp_path / "cycle"))
    assert [url for url, _ in paths["failed"]] == [broken]
    offsets = {r.url: r.next_index for r in spark.read.parquet(paths["offsets"]).collect()}
    for log in logs[1:]:
        assert offsets[log["url"]] == max(log["head"], offsets[log["url"]])
        assert offsets[log["url"]] >= log["head"]
    saved = {r.url: r.next_index for r in
             spark.read.parquet(f"{sf001}/log_offsets.parquet").collect()}
    assert offsets.get(broken) == saved.get(broken)


def test_cycle_counts_and_stage(spark, sf001, tmp_path):
    paths = collector.collect_once(spark, sf001, str(tmp_path / "cycle"))
    assert paths["failed"] == []
    funnel = collector._read_parts(spark, paths["funnel"])
    kept = collector._read_parts(spark, paths["entries"]).filter("kept").count()
    assert funnel.groupBy().sum("kept").first()[0] == kept
    lines = collector.collect.read_stage(spark, paths["stage"])
    assert lines.count() == kept
    per_file = lines.groupBy("file_name").count().collect()
    assert all(1 <= r["count"] <= 200 for r in per_file)


def test_next_cycle_goes_on_from_the_offsets_of_the_last(spark, sf001, tmp_path):
    first = collector.collect_once(spark, sf001, str(tmp_path / "first"))
    offsets = spark.read.parquet(first["offsets"])
    second = collector.collect_once(spark, sf001, str(tmp_path / "second"), offsets=offsets)
    assert collector._read_parts(spark, first["entries"]).count() > 0
    assert collector._read_parts(spark, second["entries"]).count() == 0
    assert (sorted(map(tuple, spark.read.parquet(second["offsets"]).collect()), key=str)
            == sorted(map(tuple, offsets.collect()), key=str))


def test_failing_log_is_no_short_result(spark, sf001, monkeypatch):
    def fail(*args):
        raise RuntimeError("made-up transport failure")

    monkeypatch.setattr(collector, "_collect_log", fail)
    for job in (collector.run_collect_candidates, collector.run_stage_write):
        with pytest.raises(RuntimeError, match="made-up transport failure"):
            job(spark, sf001)


def test_collection_goes_on_where_it_stopped(spark, sf001, tmp_path, monkeypatch):
    settings = Settings(collector=CollectorConfig(entries_per_cycle=9))
    state = str(tmp_path / "state")
    real, calls = collector._collect_log, []

    def breaks_off(spark_, tables_dir, log, *rest):
        calls.append(log["url"])
        staged = real(spark_, tables_dir, log, *rest)
        if calls.count(log["url"]) == 2 and log["url"] == busiest:
            raise RuntimeError("made-up failure after the files were written")
        return staged

    logs = {log["url"]: log for log in collector.followed_log_positions(spark, sf001)}
    stored = {url: sorted(r.entry_index for r in spark.read.parquet(f"{sf001}/log_entries.parquet")
                          .filter(F.col("log_url") == url).collect()
                          if log["start"] <= r.entry_index < log["head"])
              for url, log in logs.items()}
    busiest = max(stored, key=lambda url: len(stored[url]))
    monkeypatch.setattr(collector, "_collect_log", breaks_off)
    failed = collector.resume_collection(spark, sf001, state, settings)
    assert list(failed) == [busiest]
    assert collector.read_cycles(spark, state).filter(F.col("log_url") == busiest).count() == 1
    assert not collector.resume_collection(spark, sf001, state, settings)
    before = len(calls)
    assert not collector.resume_collection(spark, sf001, state, settings)
    assert len(calls) == before  # nothing was left to read

    wanted = {(url, n // 9 + 1, found[n], found[min(n + 8, len(found) - 1)],
               min(9, len(found) - n), found[min(n + 8, len(found) - 1)] + 1)
              for url, found in stored.items() for n in range(0, len(found), 9)}
    cycles = collector.read_cycles(spark, state).collect()
    assert wanted == {(c.log_url, c.cycle, c.first_index, c.last_index, c.seen, c.next_index)
                      for c in cycles}
    kept = collector.run_collect_candidates(spark, sf001)
    assert sum(c.kept for c in cycles) == kept.count()
    lines = [collector.collect.read_stage(spark, f"{c.files}/stage/*").count()
             for c in cycles if c.kept]
    assert sum(lines) == kept.count()
