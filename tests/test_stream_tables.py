"""What streams write stays in proportion to what arrives."""

import gzip
import os

from pyspark.sql import functions as F

from ctsentry.streaming import keyed, raw, silver


def _files(root):
    return [name for _, _, names in os.walk(root) for name in names if name.endswith(".parquet")]


def test_micro_batches_can_be_limited_by_bytes(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for i in range(6):
        with gzip.open(landing / f"{i}.jsonl.gz", "wt") as out:
            out.write('{"a": 1}\n')
    size = sum(f.stat().st_size for f in landing.iterdir())
    query = raw.start_raw_stream(spark, str(landing), str(tmp_path / "raw"), str(tmp_path / "ckpt"),
                                 max_bytes_per_trigger=size)
    query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "raw")).count() == 6
    assert sum(p["numInputRows"] > 0 for p in query.recentProgress) == 1


def test_looking_up_landed_files_takes_few_tasks(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for i in range(60):
        with gzip.open(landing / f"{i}.jsonl.gz", "wt") as out:
            out.write('{"a": 1}\n')
    query = raw.start_raw_stream(spark, str(landing), str(tmp_path / "raw"), str(tmp_path / "ckpt"))
    query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "raw")).count() == 60
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup(str(query.runId))
              for stage in tracker.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages) < 60


def test_silver_files_do_not_multiply_by_tasks(spark, tmp_path):
    rows = spark.range(0, 400, 1, 8).select("id", F.date_add(
        F.lit("2026-07-01").cast("date"), (F.col("id") % 5).cast("int")).alias("seen_date"))
    silver.write_silver(rows, str(tmp_path), 0)
    assert spark.read.parquet(str(tmp_path / "batch_id=0")).count() == 400
    assert len(_files(tmp_path)) <= 8


def test_an_upsert_leaves_the_large_part_of_a_table_alone(spark, tmp_path):
    table = str(tmp_path)

    def rows(ids, value):
        return ids.select(F.when(F.col("id") > 0, F.col("id")).alias("k"), F.lit(value).alias("v"))

    keyed.upsert(spark, rows(spark.range(100), 0), table, 0, ["k"])
    first = set(_files(tmp_path))
    for batch in range(1, 5):
        keyed.upsert(spark, rows(spark.range(batch), batch), table, batch, ["k"])
    keyed.upsert(spark, rows(spark.range(50), 9), table, 2, ["k"])  # a replay changes nothing
    number, stored = keyed._parts(spark, table)
    assert number == 4 and stored["parts"][0]["folder"] == "changed=0" and first <= set(_files(tmp_path))
    found = {r.k: r.v for r in keyed.read_keyed(spark, table).collect()}
    assert len(found) == keyed.read_keyed(spark, table).count() == 100
    assert {k: v for k, v in found.items() if v} == {None: 4, 1: 4, 2: 4, 3: 4}
