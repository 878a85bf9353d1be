"""Stored entries in blocks: every read opens one block, and nothing is lost between them."""

import os

import pytest
from pyspark.sql import functions as F

from ctsentry.sources import ct_source, log_blocks

# Two made-up logs; the indexes of the first have gaps, and one of its entries is there twice.
A, B = "https://a.example/", "https://b.example/"
STORED = {A: [3, 4, 900, 901, 5000, 70000, 70001], B: [1, 2]}


@pytest.fixture
def entries(spark):
    rows = [(url, i, f"leaf {i}", None) for url, found in STORED.items() for i in found]
    return spark.createDataFrame([*rows, rows[2]], "log_url string, entry_index long, "
                                 "leaf_input string, extra_data string").repartition(3)


def test_blocks_hold_the_next_entries_of_one_log_each(spark, entries, tmp_path):
    with log_blocks.laid_out(spark, entries, str(tmp_path), 3) as path:
        assert log_blocks.first_indexes(spark, path, A) == [3, 901, 70001]
        assert log_blocks.first_indexes(spark, path, B) == [1]
        block = spark.read.parquet(f"{path}/{log_blocks.log_folder(A)}/first=3")
        assert sorted(r.entry_index for r in block.collect()) == [3, 4, 900, 900]
        assert spark.read.parquet(path).select(entries.columns).exceptAll(entries).count() == 0
        assert spark.read.parquet(path).count() == entries.count()
    assert os.listdir(tmp_path) == []


def test_blocks_serve_a_log_as_the_table_does(spark, entries, tmp_path):
    table, path = str(tmp_path / "table"), str(tmp_path / "blocks")
    entries.filter(F.col("entry_index") != 900).write.parquet(table)
    log_blocks.write_blocks(spark.read.parquet(table), path, 3)
    stored, blocks = ct_source.TableTransport(table, 100), ct_source.BlockTransport(path, 100)
    for url in (A, B, "https://unknown.example/"):
        for start in (0, 3, 5, 901, 902, 5001, 70001, 70002):
            for end in (4, 902, 80000):
                assert (blocks.first_at_or_after(url, start, end)
                        == stored.first_at_or_after(url, start, end))
                part = ct_source.EntrySlice(url, None, start, end)
                assert ct_source.read_slice(blocks, part) == ct_source.read_slice(stored, part)
