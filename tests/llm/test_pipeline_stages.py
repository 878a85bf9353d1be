"""Every stage of the corpus pipeline on odd rows, and long lists in time that grows with them."""

import hashlib
import os
import subprocess
import sys
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ctsentry.llm import credentials, jobs, personal_data

# Made-up documents; the other columns have the names that operators give to their own.
COLUMNS = ("doc_id long, text string, `a.b` string, toxicity string, text_quality int, "
           "fingerprint string, personal_data int, _id int, label string, n_chars long")
TEXTS = [None, "", " \n", "Call Anna Smith at 555-123-4567 or mail a@b.example now.",
         "The quick brown fox jumps over the lazy dog and runs away from here today.",
         "The quick brown fox jumps over the lazy dog and runs away from here today."]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i if i else None, text, "x", "y", 1, "z", 2, 3, "l", 7) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[-1]], COLUMNS)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1],
                         ids=[name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_leave_other_columns_alone(spark, documents, sf001, name, stage):
    found = stage(spark, documents, sf001)
    assert found.columns == documents.columns
    untouched = [f"`{c}`" for c in documents.columns if c not in ("text", "n_chars")]
    rows = found.select(untouched).collect()
    assert rows and not set(rows) - set(documents.select(untouched).collect())
    if name == "near duplicates":
        assert len(rows) == 3  # one without words, one contact, one of the three foxes
    if name == "personal data":
        assert len(rows) == 7
        texts = {r.doc_id: r.text for r in found.collect()}
        assert texts[None] is None and texts[1] == ""
        assert "<email>" in texts[3] and "Smith" not in texts[3]
    assert stage(spark, documents.limit(0), sf001).count() == 0


def test_the_whole_pipeline_packs_what_the_stages_keep(spark, sf001):
    pieces = corpus_pipeline.run(spark, sf001)
    ids = {r.doc_id for r in jobs.corpus_table(spark, sf001, "documents").collect()}
    packed = {r.doc_id for r in pieces.collect()}
    assert packed and packed < ids


@pytest.mark.parametrize("job,key", [
    (jobs.run_toxicity, "score"), (jobs.run_quality_model, "score"), (jobs.run_packing, "tokens"),
    (jobs.run_secret_scan, "spans"), (jobs.run_quality_rules, "kept"),
    (jobs.run_personal_data, "spans"), (jobs.run_near_duplicates, "component_id"),
    (jobs.run_best_fit_packing, "piece")], ids=lambda v: getattr(v, "__name__", ""))
def test_jobs_cover_every_document(spark, sf001, job, key):
    found = job(spark, sf001)
    assert "doc_id" in found.columns
    documents = jobs.corpus_table(spark, sf001, "documents")
    assert found.select("doc_id").distinct().count() == documents.count()


def test_long_lists_of_digests_take_linear_time(spark):
    # made-up digests, one of every ten joined to its neighbours
    lines = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(150_000)]
    text = "".join(line + ("_" if i % 10 else "\n") for i, line in enumerate(lines))
    scanner = credentials.SecretScanner(credentials.read_ranks(spark))
    begin = time.monotonic()
    found = scanner.scan(text)
    assert len(found) == len(lines) and time.monotonic() - begin < 60


def test_long_lists_of_contacts_take_linear_time(spark):
    # made-up contacts
    text = "".join(f"Anna Smith; 555-{i % 900 + 100}-{i % 9000 + 1000}; p{i}@mail.example\n"
                   for i in range(20_000))
    rows = spark.createDataFrame([(1, text)], "doc_id long, text string")
    begin = time.monotonic()
    shapes = personal_data.fit_shapes(rows)
    found = personal_data.find_personal_data(rows, shapes).select(
        F.size("personal_data"), F.element_at("personal_data", 20_000)).first()
    last = text.rindex("p19999")
    assert found[0] == 60_000 and (found[1].start, found[1].end) == (last, len(text) - 1)
    hidden = rows.select(personal_data.masked(F.col("text"), shapes).alias("t")).first().t
    assert hidden.count("<name>; ") == hidden.count("<email>\n") == 20_000
    assert time.monotonic() - begin < 120


def test_executors_need_no_package(tmp_path, sf001):
    # the package is on the driver's path alone, which Python workers do not share
    package = Path(jobs.__file__).parents[2]
    script = f"""
import sys
sys.path.insert(0, {str(package)!r})
from ctsentry.llm import jobs
from ctsentry.session import build_session
spark = build_session("local[2]", 2)
for job in (jobs.run_toxicity, jobs.run_quality_model, jobs.run_bpe_round_trip, jobs.run_packing,
            jobs.run_secret_scan, jobs.run_near_duplicates):
    job(spark, {str(sf001)!r}).write.format("noop").mode("overwrite").save()
"""
    environment = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=environment,
                          capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-3000:]
