"""Secret scans: known formats, and strings too random to be words.

Known formats are found by pattern.  Other candidates are long strings of key
characters.  A window slides over each, and the counts of its characters give
its Shannon entropy, updated by one character in and one out.  A window that
exceeds the limit of its character class marks a secret, unless the string is
on the allow list.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.tables import map_texts, read_table


def _any_case(word: str) -> str:
    return "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in word)


KEYWORDS = "|".join([*map(_any_case, ("password", "passwd", "secret", "token")), _any_case("api") + "_?" + _any_case("key")])
ASSIGNMENT = re.compile(rf"""(?:{KEYWORDS})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
MIN_ASSIGNED = 6
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
CANDIDATE = re.compile(rf"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{{{WINDOW},}}")
# Entropy limits in bits per character by class; a class needs letters and digits.
LIMITS = {"hex": 3.2, "mixed": 3.8}
HEX_CHARACTERS = frozenset("0123456789abcdefABCDEF")
WEIGHT = [0.0, *(n * math.log2(n) for n in range(1, WINDOW + 1))]
# Strings that look random but are no secrets.
ALLOWED = re.compile(
    r"""[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}  # unique identifiers
    |(?:[A-Za-z]+|[0-9]+)(?:[-_./=+](?:[A-Za-z]+|[0-9]+))*[-_./=+]*  # words and numbers joined by signs
    |.*(?:EXAMPLE|example|placeholder|xxxxxx|XXXXXX).*""",
    re.VERBOSE,
)


def random_spans(text: str) -> list[tuple[int, int]]:
    """The stretches of a candidate string whose windows exceed their class's limit."""
    counts: dict[str, int] = {}
    total, not_hex, digits, spans = 0.0, 0, 0, []
    for i, char in enumerate(text):
        for sign, c in ((1, char), (-1, text[i - WINDOW] if i >= WINDOW else "")):
            if c:
                before = counts.get(c, 0)
                counts[c] = before + sign
                total += WEIGHT[min(before + sign, WINDOW)] - WEIGHT[min(before, WINDOW)] if before + sign <= WINDOW else 0.0
                not_hex += sign * (c not in HEX_CHARACTERS)
                digits += sign * c.isdigit()
        if i + 1 >= WINDOW and 0 < digits < WINDOW and math.log2(WINDOW) - total / WINDOW > LIMITS["mixed" if not_hex else "hex"]:
            start, end = i + 1 - WINDOW, i + 1
            if spans and start <= spans[-1][1]:
                spans[-1] = spans[-1][0], end
            else:
                spans.append((start, end))
    return spans


def secret_spans(text: str) -> list[tuple[int, int, str]]:
    """All secrets of a text as (start, end, kind), in order."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGNMENT.finditer(text) if len(m[1]) >= MIN_ASSIGNED]
    spans = found[:]
    for candidate in CANDIDATE.finditer(text):
        start, string = candidate.start(), candidate[0]
        own = [(start + m.start(), start + m.end(), kind) for kind, pattern in (("access", ACCESS_KEY), ("hex", HEX)) for m in pattern.finditer(string)]
        spans += own
        if not ALLOWED.fullmatch(string):
            known = own + found
            spans += [(start + a, start + b, "entropy") for a, b in random_spans(string) if not any(x < start + b and start + a < y for x, y, _ in known)]
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id and ``secrets``: an array of ``start``, ``end`` and ``kind``.

    Positions count code points; ends are exclusive.  A null or empty text has
    an empty array.  Repeated rows and null ids are reported like any others;
    other columns are ignored.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    span = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64(), "kind": pa.string()}))

    def scan(part: pa.RecordBatch) -> pa.RecordBatch:
        found = [[{"start": a, "end": b, "kind": k} for a, b, k in secret_spans(text or "")] for text in part.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([part.column(0), pa.array(found, span)], [id_column, "secrets"])

    return map_texts(docs.select(id_column, text_column), scan, f"`{id_column}` {kind}, secrets ARRAY<STRUCT<start: BIGINT, end: BIGINT, kind: STRING>>")


def spans_text(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets of each known format every document holds, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda x: x["kind"] != "entropy")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(spans_text(known), 256).alias("base_sha256"), spans_text(F.col("secrets")).alias("spans"))
