"""Replay-safe table writes for micro-batches.

Streaming sinks here are ``foreachBatch`` callbacks, which Spark may call
again for the same batch after a failure. Each batch therefore writes its own
folder (``batch_id=N``), skipped when already committed and rewritten when a
previous attempt left it incomplete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{SUCCESS}")


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder; only for one that the caller has made in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def child_names(spark: SparkSession, root: str) -> list[str]:
    """The names of the folders in ``root``."""
    fs, p = _fs(spark, root)
    return sorted(status.getPath().getName() for status in fs.listStatus(p)
                  if status.isDirectory()) if fs.exists(p) else []


def child_numbers(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Numbers N of committed children ``<prefix>=N`` of ``root``."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            try:
                n = int(name.split("=", 1)[1])
            except ValueError:
                continue
            if committed(spark, f"{root}/{name}"):
                out.append(n)
    return sorted(out)


def text_numbers(spark: SparkSession, root: str) -> list[int]:
    """Numbers N of the files ``N.json`` in ``root``."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(p)]
    return sorted(int(n.removesuffix(".json")) for n in names if n.removesuffix(".json").isdigit())


def write_batch(df: DataFrame, root: str, batch_id: int,
                partition_by: list[str] | None = None) -> bool:
    """Write one micro-batch to ``root/batch_id=N`` once; False when already committed."""
    folder = f"{root}/batch_id={batch_id}"
    spark = df.sparkSession
    if committed(spark, folder):
        return False
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return True


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file; readers of an existing one see its old or its new text, never a part."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        p.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    fresh = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(fresh, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(fresh, p, options)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
