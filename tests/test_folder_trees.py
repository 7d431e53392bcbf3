"""Folder digests lead to the same changed files as comparing all files."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetsleuth.operators import foldertree
from fleetsleuth.plans import integrity_sql as sql

OLD, NEW = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def test_only_folders_that_differ_are_compared(spark):
    both = {"/top": "A", "/etc/a/x": "B", "/etc/a/y": "C", "/copy/a/x": "B", "/copy/a/y": "C", "/srv/deep/er/z": "D", "/odd//x": "E", "/lost/f": None}
    changed = both | {"/srv/deep/er/z": "Z", "/new/file": "F"}
    rows = [(h, d, p, s) for h, d, files in (("same", OLD, changed), ("same", NEW, changed), ("host", OLD, both), ("host", NEW, changed)) for p, s in files.items() if h == "host" or s]
    manifest = spark.createDataFrame(rows, "host string, snapshot_date date, path string, sha256 string")
    tree = foldertree.folder_digests(manifest).cache()
    folders = {(r.host, "/".join(r.folder)) for r in foldertree.changed_folders(tree).collect()}
    assert folders == {("host", "srv/deep/er"), ("host", "new"), ("host", "lost")}
    found = {(r.host, r.path, r.status) for r in foldertree.changed_files(manifest, tree).collect()}
    assert found == {("host", "/srv/deep/er/z", "changed"), ("host", "/new/file", "added"), ("host", "/lost/f", "changed")}
    digests = {"/".join(r.folder): r.digest for r in tree.filter("host = 'host'").filter(tree.snapshot_date == OLD).collect()}
    assert digests["etc"] == digests["copy"] and digests["lost"] is None and digests[""] is None
    assert foldertree.changed_files(manifest.limit(0), foldertree.folder_digests(manifest.limit(0))).count() == 0
