"""Collector jobs: choose logs, plan and read entry ranges, decode, pre-filter,
stage certificate messages, and save read positions after the files exist."""

from __future__ import annotations

import functools
import json
import operator
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctsentry import schemas
from ctsentry.config import DEFAULT_SETTINGS, Settings
from ctsentry.functions.partitioning import spread
from ctsentry.functions.text import prefilter_normalize
from ctsentry.operators import catalog, collect, decode, prefilter
from ctsentry.session import scratch_path
from ctsentry.sources import batches, log_blocks, tables
from ctsentry.streaming import ct_stream


def followed_logs(spark: SparkSession, tables_dir: str,
                  settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    cat = catalog.log_catalog(tables.log_list(spark, tables_dir),
                              settings.collector.log_name_markers)
    return catalog.top_logs(cat, tables.log_heads(spark, tables_dir),
                            settings.collector.followed_logs)


def run_log_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.log_catalog(tables.log_list(spark, tables_dir))


def run_top_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return followed_logs(spark, tables_dir)


def run_entry_ranges(spark: SparkSession, tables_dir: str,
                     settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    c = settings.collector
    return catalog.entry_ranges(followed_logs(spark, tables_dir, settings),
                                tables.log_heads(spark, tables_dir),
                                tables.log_offsets(spark, tables_dir), c.backfill,
                                c.entries_per_cycle)


def run_log_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.log_growth(tables.log_heads(spark, tables_dir))


def run_collection_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of each log that were never collected."""
    return catalog.collection_gaps(tables.log_entries(spark, tables_dir),
                                   tables.log_heads(spark, tables_dir))


def unread_ranges(spark: SparkSession, tables_dir: str,
                  settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return catalog.catch_up_ranges(followed_logs(spark, tables_dir, settings),
                                   tables.log_heads(spark, tables_dir),
                                   tables.log_offsets(spark, tables_dir))


def run_ct_entries_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored entries of the followed logs between saved offset and head."""
    return catalog.scan_entries(tables.log_entries(spark, tables_dir),
                                unread_ranges(spark, tables_dir))


def run_decode_leaves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.decode_leaves(tables.log_entries(spark, tables_dir))


def run_decode_certificates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collect.decode_certificates(tables.log_entries(spark, tables_dir))


def _named(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = collect.decoded_entries(tables.log_entries(spark, tables_dir))
    return decoded.filter(collect.has_message())


def run_certificate_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _named(spark, tables_dir).select("log_url", "entry_index", "all_domains")


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = catalog.log_descriptions(tables.log_list(spark, tables_dir))
    return collect.message_columns(collect.with_source_names(_named(spark, tables_dir), names))


def run_certificate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _messages(spark, tables_dir)


def run_prefilter_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prefilter.prefilter_tokens(tables.brands(spark, tables_dir))


def _names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (_named(spark, tables_dir)
            .select("log_url", "entry_index", F.explode("all_domains").alias("name")))


def run_prefilter_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _names(spark, tables_dir).withColumn("norm", prefilter_normalize(F.col("name")))


def run_prefilter_substring(spark: SparkSession, tables_dir: str) -> DataFrame:
    tokens = prefilter.token_list(tables.brands(spark, tables_dir))
    return _names(spark, tables_dir).withColumn(
        "passes", prefilter.passes_substring(F.col("name"), tokens))


def run_prefilter_fuzzy(spark: SparkSession, tables_dir: str) -> DataFrame:
    tokens = prefilter.token_list(tables.brands(spark, tables_dir))
    return _names(spark, tables_dir).withColumn(
        "passes", prefilter.passes_fuzzy(F.col("name"), tokens))


def run_candidate_certificates(spark: SparkSession, tables_dir: str) -> DataFrame:
    tokens = prefilter.token_list(tables.brands(spark, tables_dir))
    return prefilter.candidate_certificates(_messages(spark, tables_dir), tokens).select(
        "log_url", "entry_index", "all_domains", "hits")


def run_ingest_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries read and certificates kept per log, over all stored entries."""
    tokens = prefilter.token_list(tables.brands(spark, tables_dir))
    decoded = collect.decoded_entries(tables.log_entries(spark, tables_dir))
    return collect.ingest_funnel(collect.flag_candidates(decoded, tokens))


CANDIDATE_COLUMNS = ["log_url", "entry_index", "sha256", "all_domains", "issuer_o",
                     "not_before", "not_after", "seen", "source_name", "hits"]


FLAGGED_COLUMNS = ["log_url", "entry_index", "kept", "sha256", "all_domains", "issuer",
                   "not_before", "not_after", "ts_ms", "source_name", "hits"]


def _collect_log(spark: SparkSession, tables_dir: str, log: dict, tokens: list[str],
                 paths: dict, settings: Settings) -> bool:
    """Read, decode, pre-filter and stage one log's range; True when files were staged.

    The entries come from the folder ``block`` of ``log``, if it names one, or else from
    the stored table.
    """
    part = f"log={log['position']}"
    entries = (spark.read.schema(schemas.TABLES["log_entries"]).parquet(log["block"])
               if "block" in log else tables.log_entries(spark, tables_dir))
    scanned = entries.filter(catalog.within(log["url"], log["start"], log["end"]))
    decoded = collect.decoded_entries(spread(scanned)).withColumn(
        "source_name", F.lit(log["name"]).cast("string"))
    entries_path = os.path.join(paths["entries"], part)
    (collect.flag_candidates(decoded, tokens, settings).select(*FLAGGED_COLUMNS)
        .write.mode("errorifexists").parquet(entries_path))
    stored = spark.read.parquet(entries_path)
    kept = stored.filter("kept")
    staged = collect.stage_write(collect.message_columns(kept),
                                 os.path.join(paths["stage"], part),
                                 settings.collector.rows_per_file)
    collect.ingest_funnel(stored).write.mode("errorifexists").parquet(
        os.path.join(paths["funnel"], part))
    return staged


def collect_once(spark: SparkSession, tables_dir: str, work_dir: str,
                 settings: Settings = DEFAULT_SETTINGS, offsets: DataFrame | None = None) -> dict:
    """One collector cycle that reads everything unread of the followed logs.

    Each followed log (at most ``followed_logs`` of them) runs as its own
    Spark job, concurrently, writing under ``work_dir`` its flagged entries
    (``entries/log=N``), staged message files (``stage/log=N``) and counts
    (``funnel/log=N``). A log whose job fails is reported in ``failed`` and
    keeps its saved offset; the others go on. New read positions
    (``offsets``) are written last, once the files of the logs they advance
    exist, so a crash replays the cycle rather than losing entries. The next
    cycle goes on from there when it gets them as ``offsets`` (url, next_index);
    without, a cycle starts from the stored ``log_offsets``.
    """
    if offsets is None:
        offsets = tables.log_offsets(spark, tables_dir)
    followed = followed_logs(spark, tables_dir, settings)
    ranges = catalog.catch_up_ranges(followed, tables.log_heads(spark, tables_dir),
                                     offsets)
    logs = [{"position": i, "url": r["url"], "name": r["name"], "start": r["start_index"],
             "end": r["end_index"]}
            for i, r in enumerate(followed.join(ranges, "url").orderBy("log_rank").collect())]
    tokens = prefilter.token_list(tables.brands(spark, tables_dir))
    paths = {k: os.path.join(work_dir, k) for k in ("entries", "stage", "funnel", "offsets")}
    done, failed, staged = [], [], False
    with ThreadPoolExecutor(max_workers=max(1, len(logs))) as pool:
        futures = {log["url"]: (log, pool.submit(_collect_log, spark, tables_dir, log, tokens,
                                                 paths, settings)) for log in logs}
        for url, (log, future) in futures.items():
            try:
                staged = future.result() or staged
                done.append((url, log["end"]))
            except Exception as error:
                failed.append((url, repr(error)))
    saved = catalog.saved_offsets(offsets)
    advanced = spark.createDataFrame(done, "url string, _done bigint")
    new_offsets = (saved.join(advanced, "url", "full")
                        .select("url", F.greatest("_done", "next_index").alias("next_index")))
    new_offsets.write.mode("errorifexists").parquet(paths["offsets"])
    paths.update({"staged": staged, "failed": failed})
    return paths


CYCLES = "log_url string, cycle int, first_index long, last_index long, seen long, kept long, " \
         "next_index long, files string"


def _cycles_path(state_dir: str, url: str) -> str:
    return os.path.join(state_dir, "cycles", log_blocks.log_folder(url))


def _next_cycles(spark: SparkSession, tables_dir: str, state_dir: str, log: dict,
                 tokens: list[str], settings: Settings) -> None:
    """Collect one log in capped cycles until nothing is unread; each is recorded when it is done."""
    root = _cycles_path(state_dir, log["url"])
    done = batches.text_numbers(spark, root)
    cycle, position = 1, log["start"]
    if done:
        cycle = done[-1] + 1
        position = json.loads(batches.read_text(spark, f"{root}/{done[-1]}.json"))["next_index"]
    unread = tables.log_entries(spark, tables_dir).filter(
        catalog.within(log["url"], position, log["end"]))
    with log_blocks.laid_out(spark, unread, os.path.join(state_dir, "files"),
                             settings.collector.entries_per_cycle) as blocks:
        for first in log_blocks.first_indexes(spark, blocks, log["url"]):
            # files of an attempt that broke off stay where no record names them
            files = os.path.join(state_dir, "files", uuid.uuid4().hex)
            paths = {k: os.path.join(files, k) for k in ("entries", "stage", "funnel")}
            block = f"{blocks}/{log_blocks.log_folder(log['url'])}/first={first}"
            _collect_log(spark, tables_dir, {**log, "start": first, "block": block}, tokens, paths,
                         settings)
            last, seen, kept = _read_parts(spark, paths["entries"]).agg(
                F.max("entry_index"), F.count(F.lit(1)), F.count_if("kept")).first()
            batches.write_text(spark, f"{root}/{cycle}.json", json.dumps({
                "log_url": log["url"], "cycle": cycle, "first_index": first, "last_index": last,
                "seen": seen, "kept": kept, "next_index": last + 1, "files": files}) + "\n")
            cycle += 1


def resume_collection(spark: SparkSession, tables_dir: str, state_dir: str,
                      settings: Settings = DEFAULT_SETTINGS) -> dict[str, str]:
    """Collect all followed logs from where the last run stopped; returns the error of each failed log.

    A log's first cycle starts at its position in ``log_offsets``. A cycle reads at most
    ``entries_per_cycle`` entries, stages the kept messages and then saves the log's
    position with its record under ``state_dir``; so a run that breaks off goes on
    without a gap or a repeat. Logs are collected side by side. One that fails keeps
    its position and does not stop the others.
    """
    ranges = catalog.catch_up_ranges(
        followed := followed_logs(spark, tables_dir, settings), tables.log_heads(spark, tables_dir),
        tables.log_offsets(spark, tables_dir))
    logs = [{"position": 0, "url": r["url"], "name": r["name"], "start": r["start_index"],
             "end": r["end_index"]} for r in followed.join(ranges, "url").collect()]
    tokens = prefilter.token_list(tables.brands(spark, tables_dir))
    with ThreadPoolExecutor(max_workers=max(1, len(logs))) as pool:
        running = {log["url"]: pool.submit(_next_cycles, spark, tables_dir, state_dir, log, tokens,
                                           settings) for log in logs}
    return {url: repr(future.exception()) for url, future in running.items()
            if future.exception()}


def read_cycles(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row for each finished cycle of every log, with the folder of its ``files``."""
    path = os.path.join(state_dir, "cycles")
    if not batches.exists(spark, path):
        return spark.createDataFrame([], CYCLES)
    return spark.read.schema(CYCLES).option("pathGlobFilter", "*.json").json(f"{path}/*")


def run_resumed_collection(spark: SparkSession, tables_dir: str,
                           state_dir: str | None = None) -> DataFrame:
    """All cycles until no stored entry of the followed logs is unread."""
    state_dir = state_dir or scratch_path(spark, "collection")
    if failed := resume_collection(spark, tables_dir, state_dir):
        raise RuntimeError("logs not collected: " + "; ".join(map(": ".join, failed.items())))
    return read_cycles(spark, state_dir).drop("files")


def _collect_all(spark: SparkSession, tables_dir: str, work_dir: str | None) -> dict:
    """One cycle in which every followed log must succeed; otherwise an error names the others."""
    paths = collect_once(spark, tables_dir, work_dir or scratch_path(spark, "collector"))
    if paths["failed"]:
        raise RuntimeError("logs not collected: "
                           + "; ".join(f"{url}: {error}" for url, error in paths["failed"]))
    return paths


def _read_parts(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.option("basePath", root).parquet(root).drop("log")


def run_collect_candidates(spark: SparkSession, tables_dir: str,
                           work_dir: str | None = None) -> DataFrame:
    """The kept certificates of one catch-up cycle, as stored by the collector."""
    paths = _collect_all(spark, tables_dir, work_dir)
    kept = _read_parts(spark, paths["entries"]).filter("kept")
    return collect.message_columns(kept, ["hits"]).select(*CANDIDATE_COLUMNS)


def run_stage_write(spark: SparkSession, tables_dir: str,
                    work_dir: str | None = None) -> DataFrame:
    """The staged lines one collector cycle writes, read back from the files."""
    paths = _collect_all(spark, tables_dir, work_dir)
    if paths["staged"]:
        return collect.read_stage(spark, paths["stage"])
    return spark.createDataFrame([], "file_name string, line string")


def followed_log_positions(spark: SparkSession, tables_dir: str,
                           settings: Settings = DEFAULT_SETTINGS) -> list[dict]:
    """The followed logs with their saved position and latest tree size.

    One small row per followed log (at most ``followed_logs``) reaches the
    driver, to configure the stream source.
    """
    followed = followed_logs(spark, tables_dir, settings)
    ranges = catalog.catch_up_ranges(followed, tables.log_heads(spark, tables_dir),
                                     tables.log_offsets(spark, tables_dir))
    rows = followed.join(ranges, "url").select("url", "name", "start_index", "end_index")
    return [{"url": r["url"], "name": r["name"], "start": int(r["start_index"]),
             "head": int(r["end_index"])} for r in rows.collect()]


def _follow(spark: SparkSession, tables_dir: str, out_dir: str,
            settings: Settings = DEFAULT_SETTINGS) -> str:
    logs = followed_log_positions(spark, tables_dir, settings)
    tokens = prefilter.token_list(tables.brands(spark, tables_dir))
    unread = tables.log_entries(spark, tables_dir).filter(functools.reduce(
        operator.or_, [catalog.within(log["url"], log["start"], log["head"]) for log in logs],
        F.lit(False)))
    with log_blocks.laid_out(spark, unread, out_dir, settings.collector.entries_per_cycle) as blocks:
        failed = ct_stream.follow_until_caught_up(
            spark, logs, {"transport": "blocks", "entries_path": blocks}, out_dir,
            os.path.join(out_dir, "checkpoint"), tokens, settings)
    if failed:
        raise RuntimeError("logs not followed: " + "; ".join(map(": ".join, failed.items())))
    return out_dir


def run_stream_ct_entries(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Follow the chosen logs over their stored entries until caught up; the
    kept certificate messages, each once."""
    out = _follow(spark, tables_dir, out_dir or scratch_path(spark, "ct-stream"))
    kept = ct_stream.read_collected(spark, out)
    return collect.message_columns(kept, ["hits"]).select(*CANDIDATE_COLUMNS)


def run_stream_ingest_funnel(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Running per-log counts of entries read and kept, after catching up."""
    out = _follow(spark, tables_dir, out_dir or scratch_path(spark, "ct-stream"))
    return ct_stream.running_funnel(spark, out)
