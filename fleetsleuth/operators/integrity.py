"""File-integrity operators: inventories, digests, snapshot comparison and summaries.

Digests are computed where the bytes are (before any shuffle), so later
steps move 64-character digests instead of file contents.  Snapshot
comparison is one aggregation keyed by (host, path) over both snapshots,
rather than a join of two filtered copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FNV_OFFSET = 2166136261
FNV_PRIME = 16777619

INVENTORY_COLUMNS = ["host", "snapshot_date", "path", "root", "is_dir", "depth", "length"]


def sha256_upper(content: Column) -> Column:
    """SHA-256 of bytes as 64 upper-case hex digits; null for null content."""
    return F.upper(F.sha2(content, 256))


_FNV_CHUNK_BYTES = 16 << 20


def _fnv1_values(values: list) -> list:
    """FNV-1 (32-bit) of each bytes value; None stays None.

    Values are sorted by length and hashed in chunks as a matrix, one byte
    position at a time across all rows of the chunk, so the Python loop runs
    over positions rather than over every byte of every file.  A chunk of a
    single long value falls back to a plain loop.
    """
    import numpy as np

    out = [None] * len(values)
    order = sorted((i for i, v in enumerate(values) if v is not None), key=lambda i: len(values[i]))
    k = 0
    while k < len(order):
        end = k + 1
        while end < len(order) and (end - k + 1) * len(values[order[end]]) <= _FNV_CHUNK_BYTES:
            end += 1
        chunk = order[k:end]
        k = end
        longest = len(values[chunk[-1]])
        if len(chunk) == 1:
            h = FNV_OFFSET
            for b in values[chunk[0]]:
                h = ((h * FNV_PRIME) & 0xFFFFFFFF) ^ b
            out[chunk[0]] = h
            continue
        lengths = np.array([len(values[i]) for i in chunk])
        mat = np.zeros((len(chunk), max(longest, 1)), dtype=np.uint64)
        for r, i in enumerate(chunk):
            if lengths[r]:
                mat[r, : lengths[r]] = np.frombuffer(values[i], dtype=np.uint8)
        h = np.full(len(chunk), FNV_OFFSET, dtype=np.uint64)
        first = 0
        for pos in range(longest):
            while lengths[first] <= pos:
                first += 1
            h[first:] = ((h[first:] * np.uint64(FNV_PRIME)) & np.uint64(0xFFFFFFFF)) ^ mat[first:, pos]
        for r, i in enumerate(chunk):
            out[i] = int(h[r])
    return out


def _fnv1_series(contents):
    import pandas as pd

    return pd.Series(_fnv1_values(list(contents)), dtype="Int64")


def fnv1_32(content: Column) -> Column:
    """Published 32-bit FNV-1 of bytes, unsigned in a bigint; null for null content.

    Start at 2166136261; for each byte multiply by 16777619 modulo 2^32, then
    XOR the byte.  Spark has no FNV function, so this runs as an Arrow-batched
    pandas UDF.
    """
    return F.pandas_udf(_fnv1_series, "long")(content)


def collapse_roots(files: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per host, snapshot and path: the listing with least depth, ties to the first root.

    ``carry`` names extra columns (such as a digest) taken from that row.
    """
    carry = carry or []
    keep = ["root", "is_dir", "depth", "length", *carry]
    best = F.min_by(F.struct(*keep), F.struct("depth", "root"))
    return (
        files.groupBy("host", "snapshot_date", "path")
        .agg(best.alias("_b"))
        .select("host", "snapshot_date", "path", *[F.col(f"_b.{c}").alias(c) for c in keep])
    )


def sha256_manifest(files: DataFrame) -> DataFrame:
    """(host, snapshot_date, path, sha256) for every file of every snapshot."""
    digested = files.filter(~F.col("is_dir")).withColumn("sha256", sha256_upper(F.col("content")))
    return collapse_roots(digested, ["sha256"]).select("host", "snapshot_date", "path", "sha256")


def fnv1_manifest(files: DataFrame) -> DataFrame:
    """(host, snapshot_date, path, fnv1_32) for every file of every snapshot."""
    digested = files.filter(~F.col("is_dir")).withColumn("fnv1_32", fnv1_32(F.col("content")))
    return collapse_roots(digested, ["fnv1_32"]).select("host", "snapshot_date", "path", "fnv1_32")


def snapshot_bounds(manifest: DataFrame) -> DataFrame:
    """Per host, the earliest and latest snapshot date."""
    return manifest.groupBy("host").agg(
        F.min("snapshot_date").alias("_first"), F.max("snapshot_date").alias("_last")
    )


def latest_snapshot(df: DataFrame) -> DataFrame:
    """Rows of each host's latest snapshot."""
    last = df.groupBy("host").agg(F.max("snapshot_date").alias("_last"))
    return df.join(last, "host").filter(F.col("snapshot_date") == F.col("_last")).drop("_last")


def sorted_manifest(manifest: DataFrame) -> DataFrame:
    """Each host's latest manifest in host and path order (a range-partitioned sort)."""
    return latest_snapshot(manifest).select("host", "path", "sha256").orderBy("host", "path")


def diff_manifests(manifest: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Label each path of a host added, removed, changed or unchanged between its first and last snapshot.

    ``bounds`` has the dates of these (see ``snapshot_bounds``) if the manifest is only a part of the snapshots.
    """
    m = manifest.join(snapshot_bounds(manifest) if bounds is None else bounds, "host")
    is_old = F.col("snapshot_date") == F.col("_first")
    is_new = F.col("snapshot_date") == F.col("_last")
    per_path = (
        m.filter(is_old | is_new)
        .groupBy("host", "path")
        .agg(
            F.max(is_old).alias("_has_old"),
            F.max(is_new).alias("_has_new"),
            F.max(F.when(is_old, F.col("sha256"))).alias("old_sha256"),
            F.max(F.when(is_new, F.col("sha256"))).alias("new_sha256"),
        )
    )
    old, new = F.col("old_sha256"), F.col("new_sha256")
    status = (
        F.when(~F.col("_has_old"), F.lit("added"))
        .when(~F.col("_has_new"), F.lit("removed"))
        .when(old.isNull() | new.isNull() | (old != new), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return per_path.select("host", "path", "old_sha256", "new_sha256", status.alias("status"))


def _rate_bytes(contents):
    import numpy as np
    import pandas as pd

    rated = []
    for content in contents:
        if content is None:
            rated.append((None, None))
            continue
        counts = np.bincount(np.frombuffer(content, dtype=np.uint8), minlength=256)
        share = counts[counts > 0] / max(1, len(content))
        text = not counts[[c for c in range(32) if c not in (9, 10, 13)]].any()
        if text:
            try:
                content.decode("utf-8")
            except UnicodeDecodeError:
                text = False
        rated.append((float(np.abs((share * np.log2(share)).sum())), text))
    return pd.DataFrame(rated, columns=["entropy", "is_text"]).astype({"entropy": "float64", "is_text": "boolean"})


def byte_rating(content: Column) -> Column:
    """Struct of a file's Shannon entropy in bits a byte (0 when empty) and whether it is text.

    Text is valid UTF-8 without control characters other than tab, line feed
    and carriage return.  Both are null for null content.
    """
    return F.pandas_udf(_rate_bytes, "entropy double, is_text boolean")(content)


def rate_changes(files: DataFrame) -> DataFrame:
    """(host, path, old_entropy, new_entropy, suspicious) of files changed between a host's first and last snapshot.

    A change is suspicious when text became something else, as when a file was
    encrypted.  Files are rated where their bytes are, so only digests and
    ratings are shuffled.  A file that can't be read in one of the snapshots is left out.
    """
    content = F.col("content")
    readable = files.filter(~F.col("is_dir")).select("*", sha256_upper(content).alias("sha256"), byte_rating(content).alias("rating"))
    rated = collapse_roots(readable.drop("content"), ["sha256", "rating"])
    bounds = snapshot_bounds(rated)
    changed = diff_manifests(rated).filter("status = 'changed' AND old_sha256 IS NOT NULL AND new_sha256 IS NOT NULL")
    both = rated.join(bounds, "host").filter("snapshot_date = _first OR snapshot_date = _last").groupBy("host", "path").agg(
        F.min_by("rating", "snapshot_date").alias("old"), F.max_by("rating", "snapshot_date").alias("new")
    )
    return changed.join(both, ["host", "path"]).select(
        "host", "path", F.col("old.entropy").alias("old_entropy"), F.col("new.entropy").alias("new_entropy"),
        (F.col("old.is_text") & ~F.col("new.is_text")).alias("suspicious"),
    )


def compare_manifests(previous: DataFrame, current: DataFrame) -> DataFrame:
    """What changed from one run's manifest to the next, one row per host and path in either.

    ``status`` is ``added``, ``removed``, ``changed`` or ``unchanged``, or
    ``unreadable`` for a file or folder that the later run could not read.
    Files below an unreadable folder count as removed.
    """
    old = previous.select("host", "path", F.col("sha256").alias("old_sha256"), F.lit(True).alias("_old"))
    new = current.select("host", "path", F.col("sha256").alias("new_sha256"), "length", "error", F.lit(True).alias("_new"))
    status = (
        F.when(F.col("error").isNotNull(), "unreadable")
        .when(F.col("_old").isNull(), "added")
        .when(F.col("_new").isNull(), "removed")
        .when(F.col("old_sha256").eqNullSafe(F.col("new_sha256")), "unchanged")
        .otherwise("changed")
    )
    both = old.join(new, ["host", "path"], "full_outer")
    return both.select("host", "path", "old_sha256", "new_sha256", "length", status.alias("status"))


def parent_dir(path: Column) -> Column:
    """Text before the last '/', or '/' for a top-level path."""
    parent = F.regexp_extract(path, r"^(.*)/[^/]*\z", 1)
    return F.when(parent == "", F.lit("/")).otherwise(parent)


def summarize_integrity(diff: DataFrame, suspicious: Column | None = None) -> DataFrame:
    """Per host: changed (or added) files, their parent folders, removed files and suspicious changes.

    ``suspicious`` is a caller's predicate over diff rows; without one the
    list is empty.  Lists hold distinct values, sorted.
    """
    status = F.col("status")
    touched = status.isin("added", "removed", "changed")
    flag = F.lit(False) if suspicious is None else F.coalesce(suspicious, F.lit(False))

    def listed(cond: Column, value: Column) -> Column:
        return F.array_sort(F.collect_set(F.when(cond, value)))

    return diff.groupBy("host").agg(
        listed(status.isin("changed", "added"), F.col("path")).alias("changed_files"),
        listed(touched, parent_dir(F.col("path"))).alias("changed_dirs"),
        listed(status == "removed", F.col("path")).alias("removed_files"),
        listed(touched & flag, F.col("path")).alias("suspicious_changes"),
    )


def ancestors(path: Column) -> Column:
    """'/' and every proper prefix of ``path`` that ends just before one of its '/'."""
    parts = F.split(path, "/", -1)
    n = F.size(parts)
    inner = F.transform(
        F.sequence(F.lit(2), F.greatest(n - 1, F.lit(2))),
        lambda k: F.concat(F.lit("/"), F.array_join(F.slice(parts, 2, k - 1), "/")),
    )
    return F.array_distinct(F.concat(F.array(F.lit("/")), F.when(n > 2, inner).otherwise(F.array().cast("array<string>"))))


def changed_directory_rollup(diff: DataFrame) -> DataFrame:
    """Per host and folder, the added, removed and changed files anywhere below it."""
    touched = diff.filter(F.col("status").isin("added", "removed", "changed"))
    exploded = touched.select("host", "status", F.explode(ancestors(F.col("path"))).alias("dir"))
    s = F.col("status")
    return exploded.groupBy("host", "dir").agg(
        F.count_if(s == "added").alias("n_added"),
        F.count_if(s == "removed").alias("n_removed"),
        F.count_if(s == "changed").alias("n_changed"),
    )


def length_quantiles(files: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Per host, approximate 50th, 90th and 99th percentile of file length (rank error 1/accuracy)."""
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return files.groupBy("host").agg(q.alias("_q")).select(
        "host",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


MANIFEST_STATE_COLUMNS = ["host", "path", "sha256", "first_seen", "last_seen", "deleted"]


def merge_snapshots(state: DataFrame, merged_through: DataFrame, manifest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge every snapshot newer than a host's last merged date into the stored manifest.

    Applying a batch of snapshots in date order has a closed form, computed
    here as one aggregation per (host, path): a path present in the new
    snapshots takes the digest and date of its latest appearance and is
    deleted only when absent from the host's newest snapshot; a stored path
    absent from all of them is marked deleted and keeps its digest;
    ``first_seen`` never moves.  Snapshots not newer than ``merged_through``
    are ignored, so merging the same input again changes nothing.

    Returns the new state and the new per-host ``merged_through`` table.
    """
    fresh = (
        manifest.join(merged_through, "host", "left")
        .filter(F.col("merged_through").isNull() | (F.col("snapshot_date") > F.col("merged_through")))
        .drop("merged_through")
    )
    newest = fresh.groupBy("host").agg(F.max("snapshot_date").alias("_newest"))
    seen = fresh.groupBy("host", "path").agg(
        F.max_by("sha256", "snapshot_date").alias("_sha"),
        F.min("snapshot_date").alias("_first"),
        F.max("snapshot_date").alias("_last"),
    )
    combined = (
        state.join(seen, ["host", "path"], "full_outer")
        .join(newest, "host", "left")
    )
    present = F.col("_last").isNotNull()
    touched_host = F.col("_newest").isNotNull()
    new_state = combined.select(
        "host",
        "path",
        F.when(present, F.col("_sha")).otherwise(F.col("sha256")).alias("sha256"),
        F.coalesce(F.col("first_seen"), F.col("_first")).alias("first_seen"),
        F.when(present, F.col("_last")).otherwise(F.col("last_seen")).alias("last_seen"),
        F.when(present, F.col("_last") < F.col("_newest"))
        .when(touched_host, F.lit(True))
        .otherwise(F.col("deleted"))
        .alias("deleted"),
    )
    new_marks = (
        merged_through.join(newest, "host", "full_outer")
        .select("host", F.greatest("merged_through", "_newest").alias("merged_through"))
    )
    return new_state, new_marks


def minority_versions(manifest: DataFrame) -> DataFrame:
    """Copies of a file that differ from the version more than half of its hosts hold.

    ``manifest`` has one (host, path, sha256) per host and path.  Rows without
    a digest are left out; a path without such a majority gives nothing.
    """
    known = manifest.filter(F.col("sha256").isNotNull())
    versions = known.groupBy("path", "sha256").agg(F.count("*").alias("n_same"))
    fleet = versions.groupBy("path").agg(
        F.max_by("sha256", "n_same").alias("fleet_sha256"), F.max("n_same").alias("_most"), F.sum("n_same").alias("n_hosts")
    ).filter(F.col("_most") * 2 > F.col("n_hosts"))
    rare = versions.join(fleet, "path").filter(F.col("sha256") != F.col("fleet_sha256"))
    return known.join(rare, ["path", "sha256"]).select("host", "path", "sha256", "fleet_sha256", "n_same", "n_hosts")
