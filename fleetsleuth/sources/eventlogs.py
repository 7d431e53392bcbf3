"""Readers for exported Windows event-log CSV files held as whole bodies in a table.

Each export is one row (``export_id``, ``host``, ``path``, ``exported_ts``,
``body``).  Bodies are split into records on the executors with the
standard-library CSV parser inside ``mapInArrow`` (messages span lines inside
quotes, so line-based readers cannot split them); naming, typing, filtering
and everything after is done by Spark expressions.

Two layouts exist: the fixed 27-column layout, recognised by its exact
quoted header, and event-viewer exports whose header names the columns in
any order and may omit the final ``Message`` column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsleuth.functions.csvtext import iter_csv_records
from fleetsleuth.functions.text import to_int
from fleetsleuth.schemas import FIXED_LOG_COLUMNS, VIEWER_INT_COLUMNS, VIEWER_LOG_COLUMNS
from fleetsleuth.session import ARROW_BATCH_BYTES, send_small_batches
from fleetsleuth.sources.files import host_of_file, path_below_host

FIXED_HEADER = ",".join(f'"{c}"' for c in FIXED_LOG_COLUMNS)

META = ["export_id", "host", "path", "exported_ts"]

_BATCH_RECORDS = 4096


def _split_records(batches):
    """Arrow task body: one output row per data record of every input body.

    Every input column other than ``body`` is copied onto each record.  Records
    leave in batches that are small in bytes too, since messages can be long.
    """
    import pyarrow as pa

    schema = None
    cols: dict[str, list] = {}
    size = 0

    def flush():
        batch = pa.RecordBatch.from_pydict(cols, schema=schema)
        for v in cols.values():
            v.clear()
        return batch

    for batch in batches:
        carried = [n for n in batch.schema.names if n != "body"]
        if schema is None:
            schema = pa.schema(
                [batch.schema.field(n) for n in carried]
                + [pa.field("record_no", pa.int32()), pa.field("fields", pa.list_(pa.string()))]
            )
            cols = {name: [] for name in schema.names}
        meta = {name: batch.column(name).to_pylist() for name in carried}
        for i, body in enumerate(batch.column("body")):  # one body at a time as Python text
            for no, record in enumerate(iter_csv_records(body.as_py() or "")):
                if no == 0:
                    continue
                for name in carried:
                    cols[name].append(meta[name][i])
                cols["record_no"].append(no)
                cols["fields"].append([None if v == "" else v for v in record])
                size += sum(map(len, record))
                if len(cols["record_no"]) >= _BATCH_RECORDS or size >= ARROW_BATCH_BYTES:
                    yield flush()
                    size = 0
    if schema is not None and cols["record_no"]:
        yield flush()


def _split_with_header(batches):
    """Arrow task body: every record of every input body as column names and values, by the rules of ``read_any_event_logs``."""
    import pyarrow as pa

    def places(names):
        """Where each name stands first, without those that are empty."""
        first = {name: i for i, name in reversed([*enumerate(names)]) if name}
        return [*first], [*first.values()]

    schema = pa.schema([("export_id", pa.int64()), ("host", pa.string()), ("record_no", pa.int32()), ("names", pa.list_(pa.string())), ("fields", pa.list_(pa.string()))])
    rows = {name: [] for name in schema.names}
    size = 0
    for batch in batches:
        for export_id, host, body in zip(batch.column("export_id").to_pylist(), batch.column("host").to_pylist(), batch.column("body")):
            layouts = {}
            for no, record in enumerate(iter_csv_records(body.as_py())):
                if no == 0:
                    header = [name.replace(" ", "_") for name in record]
                    layouts[len(header)] = places(header)
                    if "Message" not in header:
                        layouts[len(header) + 1] = places([*header, "Message"])
                    record = [None] * len(header)
                if len(record) not in layouts:
                    continue
                names, at = layouts[len(record)]
                for name, value in zip(schema.names, (export_id, host, no, names, [record[i] or None for i in at])):
                    rows[name].append(value)
                size += sum(len(v) for v in record if v)
                if len(rows["host"]) >= _BATCH_RECORDS or size >= ARROW_BATCH_BYTES:
                    yield pa.RecordBatch.from_pydict(rows, schema=schema)
                    rows = {name: [] for name in schema.names}
                    size = 0
    yield pa.RecordBatch.from_pydict(rows, schema=schema)


def read_any_event_logs(exports: DataFrame) -> DataFrame:
    """Records of exports with any header, as (export_id, host, record_no, cells): a map from column name to value.

    The header's fields name the columns, with spaces as underscores; of equal
    names the first counts, and a column without a name is left out.  A record
    has as many fields as the header, or one more, its ``Message``, when the
    header lacks that name.  Others are dropped.  Record 0 is the header
    itself, with null values, so that columns without records are known too.
    """
    send_small_batches(exports.sparkSession)
    whole = exports.filter("body <> ''").select("export_id", "host", "body")
    split = whole.mapInArrow(_split_with_header, "export_id bigint, host string, record_no int, names array<string>, fields array<string>")
    return split.select("export_id", "host", "record_no", F.map_from_arrays("names", "fields").alias("cells"))


def log_records(exports: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Every data record of every export body: the carried columns, 1-based ``record_no`` and ``fields``.

    ``carry`` defaults to the export metadata.  An empty field, quoted or
    not, becomes null.  The header record is not returned; header-only and
    null bodies give no rows.
    """
    send_small_batches(exports.sparkSession)
    carry = carry or META
    src = exports.filter(F.col("body").isNotNull()).select(
        *[F.col(c).cast("timestamp_ntz") if c == "exported_ts" else F.col(c) for c in carry], "body"
    )
    fields = [f for f in src.schema.fields if f.name != "body"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return src.mapInArrow(_split_records, f"{schema}, record_no int, fields array<string>")


def read_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """The exported log files anywhere below ``folder``, one row each, as the readers below take them.

    ``host`` is that of a ``host=`` folder in the path.  ``export_id`` is the
    number that the file is named by, or else a hash of its path.
    """
    files = spark.read.option("recursiveFileLookup", True).text(folder, wholetext=True)
    number = F.regexp_extract(F.col("_metadata.file_name"), r"^([0-9]+)\.csv\z", 1).try_cast("bigint")
    return files.select(
        F.coalesce(number, F.xxhash64("_metadata.file_path")).alias("export_id"),
        host_of_file().alias("host"),
        path_below_host().alias("path"),
        F.col("_metadata.file_modification_time").alias("exported_ts"),
        F.col("value").alias("body"),
    )


def _first_line(body: Column) -> Column:
    return F.regexp_replace(F.substring_index(body, "\n", 1), r"\r\z", "")


def is_fixed_layout(body: Column) -> Column:
    """The body starts with the exact fixed header line."""
    line = _first_line(body)
    return F.coalesce(line == F.lit(FIXED_HEADER), F.lit(False))


def viewer_header(body: Column) -> Column:
    """Column names of an event-viewer export: header split on commas, spaces as underscores,
    with ``Message`` appended when the header lacks it."""
    names = F.split(F.regexp_replace(_first_line(body), " ", "_"), ",", -1)
    return F.when(F.array_contains(names, "Message"), names).otherwise(F.concat(names, F.array(F.lit("Message"))))


def read_fixed_event_logs(exports: DataFrame) -> DataFrame:
    """Records of fixed-layout exports with exactly 27 fields, as 27 text columns.

    Records of any other field count are dropped (their positions still
    count in ``record_no``).  Multi-line messages stay whole.
    """
    fixed = exports.filter(F.col("body").isNotNull() & is_fixed_layout(F.col("body")))
    recs = log_records(fixed).filter(F.size("fields") == len(FIXED_LOG_COLUMNS))
    return recs.select(
        *META,
        "record_no",
        *[F.col("fields")[i].alias(c) for i, c in enumerate(FIXED_LOG_COLUMNS)],
    )


def viewer_layouts(exports: DataFrame) -> DataFrame:
    """The distinct event-viewer header layouts, with how many files use each."""
    viewer = exports.filter(F.col("body").isNotNull() & ~is_fixed_layout(F.col("body")))
    return viewer.groupBy(viewer_header(F.col("body")).alias("columns")).agg(F.count(F.lit(1)).alias("n_files"))


def read_viewer_event_logs(exports: DataFrame, only_short_headers: bool = False) -> DataFrame:
    """Records of event-viewer exports, columns bound by header name.

    Files are grouped by their header layout: each record is paired with its
    file's repaired column names and read by name, so files with reordered
    columns never swap values.  A record whose field count differs from
    its header's is dropped.  ``Event_ID`` is an int (null when not a base-10
    integer); columns a file lacks are null.  ``only_short_headers`` keeps
    only files whose header omits ``Message``.
    """
    viewer = exports.filter(F.col("body").isNotNull() & ~is_fixed_layout(F.col("body")))
    viewer = viewer.withColumn("_columns", viewer_header(F.col("body")))
    if only_short_headers:
        viewer = viewer.filter(~F.array_contains(F.split(F.regexp_replace(_first_line(F.col("body")), " ", "_"), ",", -1), "Message"))
    recs = log_records(viewer, carry=[*META, "_columns"])
    recs = recs.filter(F.size("fields") == F.size("_columns"))
    cols = []
    for c in VIEWER_LOG_COLUMNS:
        pos = F.array_position("_columns", c)
        v = F.when(pos > 0, F.element_at("fields", pos.cast("int")))
        cols.append((to_int(v) if c in VIEWER_INT_COLUMNS else v).alias(c))
    return recs.select(*META, "record_no", *cols)
