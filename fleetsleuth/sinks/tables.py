"""Versioned stored tables: each run writes a new numbered version folder.

A version is complete once its ``_COMMITTED`` marker exists; readers take
the highest complete version.  A run that stops half-way leaves an
incomplete folder that readers ignore, so a rerun starts from the last
complete state and nothing is applied twice.

Tables that are updated in place keep their rows in buckets by a hash of their
key.  A new version lists, for each bucket, the folder that holds its rows.  An
update reads and writes only the buckets that it touches; the others keep
their files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _versions(spark: SparkSession, table: str) -> list[int]:
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(status.getPath().suffix(f"/{_MARKER}")):
            out.append(int(name[2:]))
    return sorted(out)


def latest_version(spark: SparkSession, table: str) -> str | None:
    """Folder of the highest complete version, or None for a new table."""
    versions = _versions(spark, table)
    return f"{table.rstrip('/')}/v={versions[-1]}" if versions else None


def write_version(
    spark: SparkSession, table: str, parts: dict[str, DataFrame], marks: tuple[str, ...] = ()
) -> str:
    """Write the next version, one Parquet folder per part, then mark it complete.

    ``marks`` are empty marker files written before the completion marker.
    """
    versions = _versions(spark, table)
    folder = f"{table.rstrip('/')}/v={(versions[-1] + 1) if versions else 0}"
    for name, df in parts.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
    for mark in marks:
        fs, p = _fs(spark, f"{folder}/{mark}")
        fs.create(p, True).close()
    fs, p = _fs(spark, f"{folder}/{_MARKER}")
    fs.create(p, True).close()
    return folder


_BATCH_MARK = "_BATCH_"


def _last_batch(spark: SparkSession, folder: str) -> int | None:
    fs, p = _fs(spark, folder)
    ids = [
        int(s.getPath().getName()[len(_BATCH_MARK):])
        for s in fs.listStatus(p)
        if s.getPath().getName().startswith(_BATCH_MARK)
    ]
    return max(ids) if ids else None


BUCKETS = 64


def bucket_of(*keys: str) -> Column:
    """The bucket that rows with these key values belong to."""
    return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int")


def touched_buckets(rows: DataFrame, *keys: str) -> list[int]:
    """The buckets that any of the rows belongs to."""
    return [r.bucket for r in rows.select(bucket_of(*keys).alias("bucket")).distinct().collect()]


def bucket_folders(spark: SparkSession, table: str) -> dict[int, str]:
    """For each stored bucket the folder with its rows."""
    current = latest_version(spark, table)
    return {r.bucket: r.folder for r in spark.read.parquet(f"{current}/buckets").collect()} if current else {}


def read_buckets(spark: SparkSession, table: str, schema, only: list[int] | None = None) -> DataFrame:
    """The stored rows, all or those of some buckets; none for a new table."""
    folders = [folder for bucket, folder in bucket_folders(spark, table).items() if only is None or bucket in only]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def replace_buckets(
    spark: SparkSession, table: str, rows: DataFrame, keys: list[str], parts: dict[str, DataFrame] | None = None, marks: tuple[str, ...] = ()
) -> None:
    """Write a version in which ``rows`` are all rows of the buckets that they belong to.

    ``parts`` and ``marks`` are stored with the version, as ``write_version`` does.
    """
    folder = f"{table.rstrip('/')}/rows/{uuid.uuid4().hex}"
    dealt = rows.withColumn("_bucket", bucket_of(*keys)).hint("rebalance", "_bucket")  # splits a bucket that is very large
    dealt.write.partitionBy("_bucket").parquet(folder)
    fs, path = _fs(spark, folder)
    written = [status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory()]
    folders = bucket_folders(spark, table) | {int(name.removeprefix("_bucket=")): f"{folder}/{name}" for name in written}
    index = spark.createDataFrame(sorted(folders.items()), "bucket int, folder string").coalesce(1)
    write_version(spark, table, {"buckets": index, **(parts or {})}, marks)


def merge_batch(
    spark: SparkSession, table: str, batch: DataFrame, keys: list[str], batch_id: int, merge: Callable[[DataFrame, DataFrame], DataFrame]
) -> None:
    """Store ``merge(stored rows, batch)`` for the buckets that the batch touches, as a new version.

    The version records ``batch_id``; a batch not newer than the last one
    recorded is skipped, so replaying a micro-batch after a restart changes
    nothing.  Keys must not be null.
    """
    marks = (f"{_BATCH_MARK}{batch_id}",)
    current = latest_version(spark, table)
    if current is None:  # nothing to merge with, so the batch is computed and written in one pass
        replace_buckets(spark, table, batch, keys, marks=marks)
        return
    done = _last_batch(spark, current)
    if done is not None and done >= batch_id:
        return
    batch = batch.persist()
    try:
        old = read_buckets(spark, table, batch.schema, only=touched_buckets(batch, *keys))
        replace_buckets(spark, table, merge(old, batch).select(*batch.columns), keys, marks=marks)
    finally:
        batch.unpersist()


def upsert_batch(spark: SparkSession, table: str, batch: DataFrame, keys: list[str], batch_id: int) -> None:
    """Replace the rows of ``keys`` present in ``batch`` and add new keys, as ``merge_batch`` does."""

    def replaced(old: DataFrame, new: DataFrame) -> DataFrame:
        return old.join(new.select(*keys), keys, "left_anti").select(*new.columns).unionByName(new)

    merge_batch(spark, table, batch, keys, batch_id, replaced)
