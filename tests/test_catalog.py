"""Log directory, heads, ranges and the distributed rank, on tables built here (made up)."""

import datetime as dt

from pyspark.sql import functions as F

from ctsentry.functions.ranking import global_rank
from ctsentry.schemas import LOG_LIST


def _log_list(spark):
    def log(desc, url, state):
        return {"description": desc, "url": url,
                "state": None if state is None else {state: {"timestamp": "2025-01-01T00:00:00Z"}}}
    rows = [("Op A", [log("Op A ARGON 2026", "https://a.example/argon//", "usable"),
                      log("Op A Argon old", "https://a.example/old/", "retired")]),
            ("Op B", [log("Op B Oak", "https://b.example/oak", "usable"),
                      log("Op B Sapling", "https://b.example/sap/", "usable"),
                      log("Op B Nimbus", "https://b.example/nimbus/", None)]),
            ("Op C", [log("Op C Xenon", "https://c.example/xenon/", "usable"),
                      log("Op C Sphinx", "https://c.example/sphinx/", "usable")])]
    return spark.createDataFrame(rows, LOG_LIST)


def _heads(spark):
    t = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    rows = [("https://a.example/argon/", 50000, t), ("https://a.example/argon/", 60000,
                                                     t + dt.timedelta(hours=1)),
            ("https://b.example/oak/", 100, t), ("https://c.example/xenon/", 60000, t),
            ("https://c.example/sphinx/", None, t + dt.timedelta(hours=2)),
            ("https://c.example/sphinx/", 90000, t)]
    return spark.createDataFrame(rows, "url string, tree_size bigint, fetched_at timestamp")


def test_global_rank_equals_a_single_sorted_numbering(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 97).alias("score"), F.col("id").alias("key"))
    ranked = global_rank(df, [F.col("score").desc(), F.col("key").asc()], "rank")
    got = [(r.score, r.key, r.rank) for r in ranked.collect()]
    want = sorted(((s, k) for s, k in ((i % 97, i) for i in range(5000))),
                  key=lambda x: (-x[0], x[1]))
    assert [(s, k) for s, k, _ in got] == want
    assert [r for _, _, r in got] == list(range(1, 5001))
