"""A Spark data source that reads CT log entries, in batch or as a stream.

Offsets are ``{log url: next entry index}``. Each micro-batch reads, per log,
at most ``entries_per_cycle`` entries starting at the first entry available at
or after the log's position, and never beyond the log's tree size. A log whose
transport fails while offsets are planned keeps its position (it is retried
next cycle) and the other logs go on. Spark checkpoints the offsets after the
sink commits, so a restart neither loses nor repeats entries.

Reading is split into slices of index ranges, one task each. A slice pages
through ``get_entries``: a short page continues at the next index, and a slice
that cannot be read completely fails its task rather than returning part of
its range.

Transports:

* ``http``: the RFC 6962 API of a live log (``ct/v1/get-sth``, ``ct/v1/get-entries``).
* ``blocks``: stored entries laid out in the order of their indexes (``log_blocks``).
* ``table``: stored entries in Parquet (``log_url, entry_index, leaf_input,
  extra_data``), served as a log would serve them; used for replays and tests.
"""

from __future__ import annotations

import json

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from ctsentry.session import pickle_by_value

ENTRY_SCHEMA = ("log_url string, entry_index bigint, leaf_input string, extra_data string, "
                "source_name string")


class SliceFailed(RuntimeError):
    pass


class HttpTransport:
    """Pages from a live log over HTTP (not exercised without network access).
    Indexes are dense, so an empty page inside a range is a failure."""

    dense = True

    def __init__(self, page_size: int = 256, timeout: float = 30.0):
        self.page_size = page_size
        self.timeout = timeout

    def _get(self, url: str) -> dict:
        import urllib.request

        with urllib.request.urlopen(url, timeout=self.timeout) as reply:
            return json.loads(reply.read().decode("utf-8"))

    def tree_size(self, log_url: str) -> int:
        return int(self._get(f"{log_url}ct/v1/get-sth")["tree_size"])

    def first_at_or_after(self, log_url: str, index: int, end: int) -> int | None:
        return index if index < end else None

    def page(self, log_url: str, start: int, end: int) -> list[tuple[int, str, str]]:
        last = min(end - 1, start + self.page_size - 1)
        body = self._get(f"{log_url}ct/v1/get-entries?start={start}&end={last}")
        return [(start + k, e.get("leaf_input"), e.get("extra_data"))
                for k, e in enumerate(body.get("entries", []))]


class TableTransport:
    """Entries stored in Parquet, served in pages like a log. Stored indexes
    may have gaps, so an empty page means the range holds nothing more."""

    dense = False

    def __init__(self, path: str, page_size: int = 1000):
        self.path = path
        self.page_size = page_size

    def _scan(self, log_url: str, start: int, end: int, columns: list[str]):
        import pyarrow.dataset as ds

        data = ds.dataset(self.path, format="parquet")
        cond = ((ds.field("log_url") == log_url) & (ds.field("entry_index") >= start)
                & (ds.field("entry_index") < end))
        return data.to_table(columns=columns, filter=cond)

    def tree_size(self, log_url: str) -> int:
        raise SliceFailed("a stored table has no live head; pass heads explicitly")

    def first_at_or_after(self, log_url: str, index: int, end: int) -> int | None:
        """The least stored index of the range, from row groups in order of their least one.

        Once a row group begins above what is found, the others need not be read.
        """
        import pyarrow.compute as pc
        import pyarrow.dataset as ds

        cond = ((ds.field("log_url") == log_url) & (ds.field("entry_index") >= index)
                & (ds.field("entry_index") < end))
        groups = []
        for file in ds.dataset(self.path, format="parquet").get_fragments(filter=cond):
            for group in file.split_by_row_group(filter=cond):
                known = (group.row_groups[0].statistics or {}).get("entry_index", {})
                groups.append((known.get("min", 0), len(groups), group))
        best = None
        for least, _, group in sorted(groups, key=lambda g: g[:2]):
            if best is not None and best <= max(least, index):
                break
            found = group.to_table(columns=["entry_index"], filter=cond).column("entry_index")
            best = min([v for v in (best, pc.min(found).as_py()) if v is not None], default=None)
        return best

    def page(self, log_url: str, start: int, end: int) -> list[tuple[int, str, str]]:
        table = self._scan(log_url, start, end, ["entry_index", "leaf_input", "extra_data"])
        rows = sorted(zip(*(table.column(c).to_pylist()
                            for c in ("entry_index", "leaf_input", "extra_data"))))
        return rows[: self.page_size]


class BlockTransport:
    """Entries stored in blocks (``log_blocks``); only the block asked for is opened."""

    dense = False

    def __init__(self, path: str, page_size: int = 1000):
        self.path = path
        self.page_size = page_size

    def tree_size(self, log_url: str) -> int:
        raise SliceFailed("stored blocks have no live head; pass heads explicitly")

    def _blocks(self, log_url: str, start: int, end: int):
        """The blocks that may hold entries of the range, in order."""
        import hashlib

        from pyarrow import fs

        files, root = fs.FileSystem.from_uri(self.path)
        log = f"{root}/log={hashlib.sha256(log_url.encode()).hexdigest()[:16]}"
        firsts = sorted(int(found.base_name.removeprefix("first=")) for found in
                        files.get_file_info(fs.FileSelector(log, allow_not_found=True)))
        for first, following in zip(firsts, [*firsts[1:], end]):
            if first < end and (following > start or first == firsts[-1]):
                yield TableTransport(f"{self.path}/log={log.rsplit('=', 1)[1]}/first={first}",
                                     self.page_size)

    def first_at_or_after(self, log_url: str, index: int, end: int) -> int | None:
        found = (b.first_at_or_after(log_url, index, end) for b in self._blocks(log_url, index, end))
        return next((first for first in found if first is not None), None)

    def page(self, log_url: str, start: int, end: int) -> list[tuple[int, str, str]]:
        pages = (b.page(log_url, start, end) for b in self._blocks(log_url, start, end))
        return next((page for page in pages if page), [])


def make_transport(options: dict):
    kind = options.get("transport", "http")
    page = int(options.get("page_size", "256" if kind == "http" else "1000"))
    if kind == "table":
        return TableTransport(options["entries_path"], page)
    if kind == "blocks":
        return BlockTransport(options["entries_path"], page)
    return HttpTransport(page)


class EntrySlice(InputPartition):
    def __init__(self, log_url: str, name: str | None, start: int, end: int):
        self.log_url, self.name, self.start, self.end = log_url, name, start, end


def read_slice(transport, part: EntrySlice):
    """All entries of the slice, or an error: never part of it."""
    rows = []
    pos = part.start
    while pos < part.end:
        page = transport.page(part.log_url, pos, part.end)
        if not page:
            if transport.dense:
                raise SliceFailed(f"{part.log_url}: no entries from {pos} below {part.end}")
            break
        rows.extend(page)
        pos = page[-1][0] + 1
    return [(part.log_url, idx, leaf, extra, part.name) for idx, leaf, extra in rows]


def slices(transport, logs: list[dict], start: dict, end: dict,
           slice_size: int) -> list[EntrySlice]:
    """Index slices of each log's range, from its first available entry."""
    out = []
    for log in logs:
        url = log["url"]
        s, e = int(start.get(url, log["start"])), int(end.get(url, log["start"]))
        if e <= s:
            continue
        first = transport.first_at_or_after(url, s, e)
        if first is None:
            continue
        for lo in range(first, e, slice_size):
            out.append(EntrySlice(url, log.get("name"), lo, min(e, lo + slice_size)))
    return out


class CTLogStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.logs = json.loads(self.options["logs"])
        self.cap = int(self.options.get("entries_per_cycle", "5000"))
        self.slice_size = int(self.options.get("slice_size", "1000"))
        self.transport = make_transport(self.options)
        self.position: dict | None = None

    def initialOffset(self) -> dict:
        return {log["url"]: int(log["start"]) for log in self.logs}

    def _head(self, log: dict) -> int:
        if log.get("head") is not None:
            return int(log["head"])
        return self.transport.tree_size(log["url"])

    def latestOffset(self) -> dict:
        if self.position is None:
            self.position = self.initialOffset()
        target = {}
        for log in self.logs:
            url = log["url"]
            pos = int(self.position.get(url, log["start"]))
            try:
                head = self._head(log)
                first = self.transport.first_at_or_after(url, pos, head)
                target[url] = max(pos, head) if first is None else min(head, first + self.cap)
            except Exception:
                target[url] = pos
        self.position = target
        return target

    def partitions(self, start: dict, end: dict):
        if self.position is None:
            self.position = end
        return slices(self.transport, self.logs, start, end, self.slice_size)

    def read(self, partition: EntrySlice):
        return iter(read_slice(make_transport(self.options), partition))

    def commit(self, end: dict) -> None:
        if self.position is None:
            self.position = end


class CTLogBatchReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.logs = json.loads(self.options["logs"])
        self.slice_size = int(self.options.get("slice_size", "1000"))

    def partitions(self):
        start = {log["url"]: int(log["start"]) for log in self.logs}
        end = {log["url"]: int(log["end"]) for log in self.logs}
        return slices(make_transport(self.options), self.logs, start, end, self.slice_size)

    def read(self, partition: EntrySlice):
        return iter(read_slice(make_transport(self.options), partition))


class CTLogDataSource(DataSource):
    """``spark.read/readStream.format("ct_log")``; option ``logs`` is a JSON list
    of ``{"url", "name", "start", "end" (batch) or "head" (stream, optional)}``."""

    @classmethod
    def name(cls) -> str:
        return "ct_log"

    def schema(self) -> str:
        return ENTRY_SCHEMA

    def reader(self, schema):
        return CTLogBatchReader(self.options)

    def streamReader(self, schema):
        return CTLogStreamReader(self.options)


def register(spark) -> None:
    pickle_by_value(__name__)
    spark.dataSource.register(CTLogDataSource)
