"""Compare large folder trees by digests of their folders.

Each folder's digest covers the names and digests of all that lies in it, and
so of all below it (a Merkle tree).  Two snapshots of a host with equal roots
are equal.  Where the roots differ, folder digests tell which folders hold
different files, and only the files of these are compared.  A tree has a row
per folder, not per file, so it is cheap to store with a snapshot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsleuth.operators.integrity import diff_manifests, parent_dir, snapshot_bounds
from fleetsleuth.session import checkpoint

# Entries of a folder are first digested in so many parts, so that no task lists all of a huge folder.
FOLDER_PARTS = 1024
_FOLDER = ["host", "snapshot_date", "folder"]


def folder_names(path: Column) -> Column:
    """Names of the folders that lead to a file, from the top; none for a file at the top or a null path."""
    return F.coalesce(F.array_remove(F.split(parent_dir(path), "/"), ""), F.array().cast("array<string>"))


def _digested(entries: DataFrame) -> DataFrame:
    """One digest per folder of its entries' (name, digest); null if that of any entry is."""

    def digest(name: str) -> Column:
        listed = F.array_sort(F.collect_list(F.struct(name, "digest")))
        return F.when(F.count_if(F.col("digest").isNull()) == 0, F.sha2(F.to_json(listed), 256)).alias("digest")

    parts = entries.withColumn("part", F.pmod(F.xxhash64("name"), F.lit(FOLDER_PARTS)))
    return parts.groupBy(*_FOLDER, "part").agg(digest("name")).groupBy(*_FOLDER).agg(digest("part"))


def folder_digests(manifest: DataFrame) -> DataFrame:
    """(host, snapshot_date, folder, digest, files_digest) for every folder with files in or below it.

    ``folder`` lists the folder's names from the top.  ``digest`` covers all
    below the folder, ``files_digest`` only files directly in it, and is empty
    without any.  Both are null where a file could not be read, as nothing is
    known then.  Equal trees have equal digests wherever they lie.  One pass is
    made for each level of folders, from the lowest up.
    """
    files = manifest.select("host", "snapshot_date", folder_names(F.col("path")).alias("folder"), F.substring_index("path", "/", -1).alias("name"), F.col("sha256").alias("digest"))
    own = checkpoint(_digested(files))
    deepest = own.agg(F.max(F.size("folder"))).first()[0] or 0
    levels = []
    for depth in range(deepest, -1, -1):
        entries = own.filter(F.size("folder") == depth).select(*_FOLDER, F.lit("").alias("name"), "digest")
        if levels:
            parent = F.slice("folder", 1, depth).alias("folder")
            entries = entries.unionByName(levels[-1].select("host", "snapshot_date", parent, F.element_at("folder", -1).alias("name"), "digest"))
        levels.append(checkpoint(_digested(entries)))
    of_files = own.select(*_FOLDER, F.struct("digest").alias("files"))
    files_digest = F.when(F.col("files").isNull(), "").otherwise(F.col("files.digest")).alias("files_digest")
    return reduce(DataFrame.unionByName, levels).join(of_files, _FOLDER, "left").select(*_FOLDER, "digest", files_digest)


def changed_folders(tree: DataFrame) -> DataFrame:
    """(host, folder) of folders whose own files may differ between a host's first and last snapshot."""

    def differing(rows: DataFrame, digest: str) -> DataFrame:
        old = F.max(F.when(F.col("snapshot_date") == F.col("_first"), F.col(digest)))
        new = F.max(F.when(F.col("snapshot_date") == F.col("_last"), F.col(digest)))
        return rows.groupBy("host", "folder").agg(old.alias("old"), new.alias("new")).filter("old IS NULL OR new IS NULL OR old <> new").select("host", "folder")

    dated = tree.join(snapshot_bounds(tree), "host")
    hosts = differing(dated.filter(F.size("folder") == 0), "digest").select("host")
    return differing(dated.join(hosts, "host", "left_semi"), "files_digest")


def changed_files(manifest: DataFrame, tree: DataFrame) -> DataFrame:
    """The rows of ``diff_manifests`` that are not unchanged, found by comparing only folders that differ."""
    within = manifest.withColumn("folder", folder_names(F.col("path"))).join(changed_folders(tree), ["host", "folder"], "left_semi")
    return diff_manifests(within.drop("folder"), snapshot_bounds(tree)).filter("status <> 'unchanged'")
