"""Find secrets in texts, by their own form and by the names that they are assigned to.

Three forms are recognised anywhere: a value after a word such as ``password``
and ``=`` or ``:`` (assign), an access key (access) and a long run of hex
digits (hex).  Besides, source and configuration syntax is read as pairs of a
name and a literal.  A name assigned from another name takes on its literal,
and a literal is reported (named) where the names it ends up under are
sensitive and it looks random enough to be a secret.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsleuth.llm.arrowtext import map_texts
from fleetsleuth.session import read_table

KINDS = ("assign", "access", "hex", "named")
MIN_SCORE = 3.0

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

# A type after a colon: names with arguments in brackets, joined by | or &.
_ARGUMENTS = r"[\[<({][^\[\]<>(){}]*+[\]>)}]"
for _ in range(3):  # brackets within brackets
    _ARGUMENTS = rf"[\[<({{](?:[^\[\]<>(){{}}]++|{_ARGUMENTS})*+[\]>)}}]"
_TYPE = (
    r"""(?:[&*?]|\[[\w:]*\])*+(?:'\w+\x20)?(?:(?:mut|const|readonly|dyn)\x20)?"""
    rf"""(?:"[^"\n]*"|'[^'\n]*'|[A-Za-z_]\w*+(?:(?:\.|::)\w++)*+)(?:{_ARGUMENTS}|[?!*])*+"""
)
# A name (with dots, dashes or brackets), = := : or =>, then what is assigned:
# a quoted literal, a bare value up to white space or a delimiter, or a name.
# Before = a type may follow the name after a colon, or a second word after a
# space; there languages differ in which of the two words is the type.
_PAIR = re.compile(
    r"""(?<![\w.$-])["']?(?P<name>[A-Za-z_$][\w$.-]*+)["']?(?:\x20?\[["'](?P<key>[\w.-]++)["']\])?"""
    rf"""(?:[\x20\t]*[?!]?:[\x20\t]*(?P<type>{_TYPE}(?:\x20*[|&]\x20*{_TYPE})*+)(?=[\x20\t]*=(?![=>]))"""
    r"""|[\x20\t]+(?:As\x20)?(?:[&*]|\[\w*\])*+(?P<second>[A-Za-z_$][\w$.-]*+)(?:[\[(]\w*[\])])?(?=[\x20\t]+:?=[\x20\t]))?"""
    r"""[\x20\t]*(?::=|=>|=(?!=)|:(?!:))[\x20\t]*"""
    r"""(?:"(?P<double>(?:[^"\\\n]|\\.)*)"|'(?P<single>(?:[^'\\\n]|\\.)*)'|(?P<bare>[^\s"',;(){}\[\]]+))""",
    re.ASCII,
)
# Words beside a name that are never assigned to.
_NO_NAMES = {"const", "char", "string", "String", "str"}
# A literal that as a whole refers to values kept elsewhere: ${...}, $(...) or
# $NAME, more of them joined by punctuation, or a path below one.  A $name in
# small letters has no digits here, as a password such as $ecr3tW0rd may.
_REFERENCE = r"\$(?:\{(?:[^{}]|\{[^{}]*\})*\}+|\((?:[^()]|\([^()]*\))*\)+|[A-Z_][A-Z0-9_]*+(?![a-z])|[A-Za-z_]++(?![0-9]))"
_REFERENCES = re.compile(rf"{_REFERENCE}(?:[:@/.-]*+{_REFERENCE}|/[\w./-]*+)*+\Z", re.ASCII)
# Without quotes $name is a variable, whatever its letters, and may have members.
_VARIABLE = re.compile(r"\$[A-Za-z_]\w*(?:(?:->|::?|\.)\$?\w+)*\Z", re.ASCII)
_NAME = re.compile(r"[A-Za-z_$][\w$.-]*\Z", re.ASCII)
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")
# How strongly a part of a name points to a secret.
NAME_WEIGHTS = {
    "password": 2.0, "passwd": 2.0, "passphrase": 2.0, "pwd": 2.0, "secret": 2.0, "credential": 2.0, "credentials": 2.0,
    "token": 1.5, "apikey": 2.0, "auth": 1.0, "private": 1.0, "signing": 1.0, "encryption": 1.0, "access": 0.5, "api": 0.5, "key": 1.0,
}


def _bits(literal: str) -> float:
    """Shannon entropy per character."""
    return -sum(n / len(literal) * math.log2(n / len(literal)) for n in Counter(literal).values())


def literal_score(names: list[str], literal: str) -> float:
    """Weight of the most telling name plus the entropy of the literal in bits, above 2 per character.

    Literals under 8 characters, with white space, or that only refer to a
    value kept elsewhere (``${...}``, ``$NAME``, ``<...>``, ``%...%``) score 0.
    """
    if len(literal) < 8 or re.search(r"\s|^<.*>$|^%.*%$|^\{\{", literal) or _REFERENCES.match(literal):
        return 0.0
    weight = max(sum(NAME_WEIGHTS.get(p.lower(), 0.0) for p in set(_NAME_PART.findall(name))) for name in names)
    return weight + _bits(literal) - 2 if weight >= 1.5 else 0.0


def _named_literals(text: str) -> list[tuple[int, int]]:
    """Spans of literals that end up under a sensitive name."""
    literals: dict[tuple[int, int], list[str]] = {}
    holds: dict[str, tuple[int, int]] = {}
    for m in _PAIR.finditer(text):
        names = [n for n in (m["key"] or m["name"], m["second"]) if n and n not in _NO_NAMES] or [m["name"]]
        span = m.span(next(g for g in ("double", "single", "bare") if m[g] is not None))
        if m["bare"] in holds:  # a constant handed on under another name
            span = holds[m["bare"]]
        elif m["bare"] and (_VARIABLE.match(m["bare"]) or _NAME.match(m["bare"]) and not re.search(r"\d", m["bare"])):
            for name in names:  # a word or a name whose value is unknown
                holds.pop(name, None)
            continue
        holds.update(dict.fromkeys(names, span))
        # In "else: name = ..." the name stands where a type would.
        literals.setdefault(span, []).extend([*names, m["type"]] if m["type"] and _NAME.match(m["type"]) else names)
    return [span for span, names in literals.items() if literal_score(names, text[slice(*span)]) >= MIN_SCORE]


def find_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret in code points, by start, then kind in the order of KINDS.

    Spans of one form do not overlap; a literal that an assign, access or hex
    span already covers is not reported again as named.
    """
    spans = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    spans += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    if "=" in text or ":" in text:
        plain = list(spans)
        spans += [(a, b, "named") for a, b in _named_literals(text) if not any(s <= a and b <= e for s, e, _ in plain)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, secrets): per document an array of (start, end, kind), empty for a text without secrets."""
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    def make(texts: pa.Array) -> list[pa.Array]:
        found = [[dict(zip(("start", "end", "kind"), s)) for s in find_spans(t.as_py() or "")] for t in texts]
        return [pa.array(found, type=pa.list_(span))]

    return map_texts(docs, make, "secrets array<struct<start: long, end: long, kind: string>>", id_col, text_col)


def joined_spans(spans) -> F.Column:
    """An array of secrets as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how many secrets of each form it holds, and where they are.

    ``base_sha256`` digests the spans found by form alone, so that two scans
    can be compared without listing them; ``spans`` has all of them.
    """
    found = find_secrets(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    by_form = F.filter("secrets", lambda s: s["kind"] != "named")
    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(joined_spans(by_form), 256).alias("base_sha256"),
        joined_spans(F.col("secrets")).alias("spans"),
    )
