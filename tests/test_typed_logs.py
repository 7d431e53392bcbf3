"""Logs with any header keep all their columns, each in the type that all its values fit."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

from fleetsleuth.operators.eventlogs import column_types, typed_columns
from fleetsleuth.plans import eventlogs

SCHEMA = "export_id long, host string, path string, exported_ts timestamp_ntz, body string"


def summary(rows):
    return {r.name: (r.type, r.n_files, r.n_values) for r in rows.collect()}


def test_unknown_columns_and_types(spark, tmp_path):
    bodies = [
        'Id,Own Column,When,id\n1,"two\nlines",2024-01-02 03:04:05,x\n2,,,\nshort,record\n',
        "When,Id,Id,Message,Late\r\n1/2/2024 3:04:05 PM,-9223372036854775808,ignored,text,9\r\n",
        "Id,Empty\n3,,a message without a name\n4,\n",
        "Id,Late\n9223372036854775807,soon,m\n", "Only,Header", "", None,
    ]
    exports = spark.createDataFrame([(i, "h", "p", None, b) for i, b in enumerate(bodies)], SCHEMA)
    path = str(tmp_path / "logs")
    assert summary(eventlogs.store_typed_logs(exports, path)) == {
        "Id": ("bigint", 4, 6), "Own_Column": ("string", 1, 1), "When": ("timestamp", 2, 2), "id": ("string", 1, 1), "Message": ("string", 3, 3),
        "Late": ("string", 2, 2), "Empty": ("string", 0, 0), "Only": ("string", 0, 0), "Header": ("string", 0, 0),
    }
    stored = spark.read.parquet(path).orderBy("export_id", "record_no").collect()
    assert [r["Id"] for r in stored] == [1, 2, -(2**63), 3, 4, 2**63 - 1]
    assert (stored[0]["Own_Column"], stored[0]["id_2"], stored[0]["When"]) == ("two\nlines", "x", dt.datetime(2024, 1, 2, 3, 4, 5))
    assert (stored[2]["When"], stored[3]["Message"]) == (dt.datetime(2024, 1, 2, 15, 4, 5), "a message without a name")


def test_only_digits_are_cast_to_numbers(spark):
    cells = [{"n": "-1", "digits": "9" * 20, "mixed": "2024-01-02 03:04:05", "none": None}, {"n": "0" * 21, "digits": "1", "mixed": "1234567890123456789", "none": None}, {}, None]
    records = spark.createDataFrame([(1, c) for c in cells], "export_id long, cells map<string, string>")
    types = column_types(records)
    assert summary(types) == {"n": ("bigint", 1, 2), "digits": ("string", 1, 2), "mixed": ("string", 1, 2), "none": ("string", 0, 0)}
    # A cast that stands twice is computed for every value, not only for those of digits.
    assert types._jdf.queryExecution().optimizedPlan().toString().count("as bigint)") == 1


def test_many_columns_are_read_by_methods_short_enough_to_compile(spark, capsys):
    names = [f"c{i:02}" for i in range(60)]
    kinds = {name: ("string", "bigint", "timestamp")[i % 3] for i, name in enumerate(names)}
    value = {"string": "", "bigint": "-7", "timestamp": "1/2/2024 3:04:05 PM"}
    full = {name: value[kind] for name, kind in kinds.items()}
    cells = [full, {**full, "c01": None, "c02": None}, {"c00": "x", "other": "y"}, {}, None]
    records = spark.createDataFrame([(1, "h", no, c) for no, c in enumerate([full, *cells])], "export_id long, host string, record_no int, cells map<string, string>")
    typed = typed_columns(records, kinds)
    found = [(r.record_no, r.c00, r.c01, r.c02, r.c58) for r in typed.orderBy("record_no").collect()]
    number, time = -7, dt.datetime(2024, 1, 2, 15, 4, 5)
    assert found == [(1, "", number, time, number), (2, "", None, None, number), (3, "x", None, None, None), (4, None, None, None, None), (5, None, None, None, None)]
    typed.explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:([0-9]+)", capsys.readouterr().out)
    assert all(int(size) < 8000 for size in sizes)  # the JVM interprets longer methods


def test_whole_table(spark, odd_dir):
    number, columns = re.compile(r"-?[0-9]+\Z"), {}
    time = re.compile(r"[0-9]{4}(-[0-9]{2}){2} [0-9:]{8}\Z|([0-9]{1,2}/){2}[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} [AP]M\Z")
    for r in spark.read.parquet(f"{odd_dir}/log_exports.parquet").collect():
        header, *records = list(csv.reader(io.StringIO(r.body or "", newline=""))) or [[]]
        names = [h.replace(" ", "_") for h in header]
        extra = [] if "Message" in names else ["Message"]
        for name in names:
            columns.setdefault(name, (set(), []))
        for record in records:
            if len(record) in (len(names), len(names + extra)):
                for name, value in zip(names + extra, record):
                    if value:
                        files, values = columns.setdefault(name, (set(), []))
                        files.add(r.export_id)
                        values.append(value)
    kind = lambda values: "string" if not values else "bigint" if all(map(number.match, values)) else "timestamp" if all(map(time.match, values)) else "string"
    assert summary(eventlogs.typed_log_store(spark, odd_dir)) == {n: (kind(v), len(f), len(v)) for n, (f, v) in columns.items()}
