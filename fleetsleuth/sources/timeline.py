"""Readers for MFT timeline exports and the analyst watchlist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsleuth.functions.text import strip_ascii_ws
from fleetsleuth.schemas import TIMELINE_RAW_COLUMNS, TIMELINE_RAW_SCHEMA
from fleetsleuth.session import send_small_batches
from fleetsleuth.sources.files import host_of_file, path_below_host


def read_timeline(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read timeline rows stored as Parquet with a declared all-text schema.

    Columns are bound by name, so exports whose columns come in another order
    read the same.  Nothing is inferred, trimmed or converted: ``007`` stays
    ``007`` and a bare time stays text.  A missing path raises.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = spark.read.schema(TIMELINE_RAW_SCHEMA).parquet(*paths)
    return df.select("host", "src_file", "src_line", *TIMELINE_RAW_COLUMNS)


def _name_by_header(batches):
    """Arrow task body: each file's records, numbered from 1, with the columns that its first record names.

    Takes (file, host, src_file, fields ...).  One task reads a file from its
    start to its end, so the header comes first and a file's rows stand together.
    """
    import pyarrow as pa
    import pyarrow.compute as pc

    schema = pa.schema([("host", pa.string()), ("src_file", pa.string()), ("src_line", pa.int64()), *[(c, pa.string()) for c in TIMELINE_RAW_COLUMNS]])
    current, names, line = None, [], 0
    for batch in batches:
        runs, start = pc.run_end_encode(batch.column("file")), 0
        for file, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            if file != current:
                current, names, line = file, [field[start].as_py() for field in batch.columns[3:]], 1
                start += 1
            rows = batch.slice(start, end - start)
            fields = [rows.column(3 + names.index(c)) if c in names else pa.nulls(len(rows), pa.string()) for c in TIMELINE_RAW_COLUMNS]
            numbers = pa.array(range(line, line + len(rows)), pa.int64())
            yield pa.RecordBatch.from_arrays([rows.column("host"), rows.column("src_file"), numbers, *fields], schema=schema)
            start, line = end, line + len(rows)


def read_timeline_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read pipe-delimited timeline exports, one or a folder of them, whose first record names the columns.

    Columns are bound by each file's own header, so exports with columns in
    another order read the same; all must have equally many.  Values stay text
    as exported; quoted fields may hold pipes, doubled quotes and line breaks,
    and an empty field is null.  ``host`` is that of a ``host=`` folder in the
    path, and ``src_file`` the path below it.  ``src_line`` is the record's
    1-based position in its file, the header not counted.  A missing path raises.
    """
    send_small_batches(spark)
    rows = spark.read.options(sep="|", escape='"', multiLine=True, maxCharsPerColumn=-1, recursiveFileLookup=True).csv(paths)
    records = rows.select(F.col("_metadata.file_path").alias("file"), host_of_file().alias("host"), path_below_host().alias("src_file"), *rows.columns)
    return records.mapInArrow(_name_by_header, TIMELINE_RAW_SCHEMA)


def read_watchlist(spark: SparkSession, lines: DataFrame | str) -> DataFrame:
    """Clean watchlist terms: ASCII white space stripped, blanks dropped, exact duplicates removed.

    ``lines`` is a DataFrame with a ``line`` column, or a path of a text file
    with one term per line.
    """
    if isinstance(lines, str):
        lines = spark.read.text(lines).withColumnRenamed("value", "line")
    return (
        lines.select(strip_ascii_ws("line").alias("term"))
        .filter(F.col("term") != "")
        .distinct()
    )
