"""Comma-separated text held in a column: splitting into records and fields.

Event-log exports arrive as whole file bodies in a table column, and their
messages span lines inside quotes, so they cannot be read line by line.
These helpers run inside Arrow-batched Python tasks (``mapInArrow``): each
task parses the bodies of its own rows, and Spark does the rest.

Rules: a record ends at LF or CR LF outside quotes; a field starting with a
double quote runs to the matching quote, with ``""`` standing for one quote;
a final line break adds no record.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator

_QUOTED = re.compile(r'"([^"]*(?:""[^"]*)*)"')
_LONE_CR = re.compile(r"\r(?!\n)")
_UNQUOTED = re.compile(r"(?:[^,\r\n]|\r(?!\n))*")


def csv_records(text: str) -> list[list[str]]:
    """All records of ``text``; see ``iter_csv_records``."""
    return list(iter_csv_records(text))


def iter_csv_records(text: str) -> Iterator[list[str]]:
    """Records of ``text``, one at a time, as lists of field values (quoted and unquoted alike).

    The standard parser also ends records at a lone CR, so texts that hold one
    go through the slower scanner below.
    """
    if _LONE_CR.search(text):
        return ([value for value, _ in record] for record in csv_records_with_quotes(text))
    csv.field_size_limit(sys.maxsize)
    return csv.reader(io.StringIO(text, newline=""))


def csv_records_with_quotes(text: str) -> list[list[tuple[str, bool]]]:
    """Records as ``(value, was_quoted)`` pairs, so ``""`` and an empty field differ."""
    records: list[list[tuple[str, bool]]] = []
    pos, n = 0, len(text)
    while pos < n:
        fields: list[tuple[str, bool]] = []
        while True:
            if pos < n and text[pos] == '"':
                m = _QUOTED.match(text, pos)
                if m is None:
                    fields.append((text[pos + 1 :].replace('""', '"'), True))
                    pos = n
                else:
                    value = m.group(1).replace('""', '"')
                    pos = m.end()
                    tail = _UNQUOTED.match(text, pos)
                    if tail.end() > pos:
                        value += tail.group()
                        pos = tail.end()
                    fields.append((value, True))
            else:
                m = _UNQUOTED.match(text, pos)
                fields.append((m.group(), False))
                pos = m.end()
            if pos >= n:
                break
            if text[pos] == ",":
                pos += 1
                continue
            pos += 2 if text.startswith("\r\n", pos) else 1
            break
        records.append(fields)
    return records

