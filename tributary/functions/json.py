"""Typed access to JSON message text.

Messages are parsed once into Spark's VARIANT type, which keeps the JSON type
of every value.  That lets a job tell the number 12 from the text "12", and a
fraction from an integer, without leaving the JVM.  Every helper here returns a
Column, so decoding stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Plain decimal integers, with an optional sign: "12", "-5", "+7", "007".
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Decimal numbers with an optional fraction and exponent: "1.50", "-2", "1e3".
NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_NUMBER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def parse_object(value: Column | str) -> Column:
    """Parse text into a VARIANT, or NULL unless it is a JSON object.

    NULL, empty, truncated and non-JSON text give NULL, and so do valid JSON
    arrays, strings and numbers, and an object with anything but white space
    after it.
    """
    value = F.col(value) if isinstance(value, str) else value
    # The parser ignores what follows a value.  Inside brackets, only a closing
    # bracket or a comma could follow the object unnoticed.
    listed = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    alone = F.try_variant_get(listed, "$[1]", "variant").isNull()
    # Inside an object, a closing bracket doesn't go unnoticed.
    nested = F.try_parse_json(F.concat(F.lit('{"value":'), value, F.lit("}"))).isNotNull()
    # A parsed value whose text opens with "{" is an object; this avoids
    # walking the whole value to compute its schema.
    opens = value.rlike(r"^\s*\{")
    return F.when(opens & alone & (~value.rlike(r"\}\s*\]") | nested), F.try_variant_get(listed, "$[0]", "variant"))


def json_path(key: str) -> str:
    """A VARIANT path that reads ``key`` literally, dots and spaces included."""
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def field(obj: Column, key: str) -> Column:
    """The value at ``key`` of a parsed object as a VARIANT; NULL if absent."""
    return F.try_variant_get(obj, json_path(key), "variant")


def kind(value: Column) -> Column:
    """JSON kind of a VARIANT value: STRING, BIGINT, DOUBLE, DECIMAL(p,s),
    BOOLEAN, OBJECT<...>, ARRAY<...>, VOID for JSON null, NULL when absent."""
    return F.schema_of_variant(value)


def is_missing(value: Column) -> Column:
    """True when a field is absent or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def as_text(value: Column) -> Column:
    """A value as text: strings unquoted, numbers and objects as their JSON
    text, NULL when absent or JSON null."""
    return F.when(~is_missing(value), F.try_variant_get(value, "$", "string"))


def text_only(value: Column) -> Column:
    """A value that is a JSON string, else NULL."""
    return F.when(kind(value) == "STRING", F.try_variant_get(value, "$", "string"))


def _integer_literal(value: Column) -> Column:
    """Decimal text of a JSON integer or of integer text; NULL otherwise.

    Fractions (1.5, 5.0), exponents (1e3) and other text give NULL.  JSON
    integers within 64 bits parse as integer kinds; larger ones parse as
    decimals and are out of range for both targets anyway.
    """
    k = kind(value)
    text = F.try_variant_get(value, "$", "string")
    is_int = k.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | ((k == "STRING") & text.rlike(INTEGER_TEXT))
    return F.when(is_int, text)


def strict_int(value: Column, bits: int = 32) -> Column:
    """An integer or integer text within 32 (or 64) bits; NULL when it is
    absent, JSON null, or does not convert.  Pair with :func:`is_missing` to
    tell a failed conversion from an absent value."""
    target = "int" if bits == 32 else "bigint"
    return _integer_literal(value).try_cast(target)


def converts_to_int(value: Column, bits: int = 32) -> Column:
    """True when the value is absent, JSON null, or a convertible integer."""
    return is_missing(value) | strict_int(value, bits).isNotNull()


def lenient_double(value: Column) -> Column:
    """A JSON number or numeric text as DOUBLE; anything else is NULL."""
    k = kind(value)
    text = F.try_variant_get(value, "$", "string")
    is_number = k.isin(*_NUMBER_KINDS) | k.startswith("DECIMAL(")
    return (
        F.when(is_number, F.try_variant_get(value, "$", "double"))
        .when((k == "STRING") & text.rlike(NUMERIC_TEXT), text.try_cast("double"))
    )


def quote_numbers(value: Column | str) -> Column:
    """JSON text with each number as a string, spelled as it was.

    Parsers turn 1.50 into 1.5 and 1e3 into 1000.0.  The text is cut at its
    quotes, so every other piece lies outside strings.
    """
    value = F.col(value) if isinstance(value, str) else value
    # Valid JSON holds no bare control characters, so they can stand for escapes.
    escapes = [("\\\\", "\x01"), ('\\"', "\x02")]
    for escape, mark in escapes:
        value = F.replace(value, F.lit(escape), F.lit(mark))
    pieces = F.transform(
        F.split(value, '"'),
        lambda piece, i: F.when(i % 2 == 0, F.regexp_replace(piece, r"(-?[0-9][0-9.eE+-]*)", '"$1"')).otherwise(piece),
    )
    value = F.array_join(pieces, '"')
    for escape, mark in escapes:
        value = F.replace(value, F.lit(mark), F.lit(escape))
    return value


def text_to_integer(text: Column, bits: int = 32) -> Column:
    """Integer text (already extracted as a string) to INT or BIGINT; NULL if
    it is not plain integer text or is out of range."""
    target = "int" if bits == 32 else "bigint"
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(target))


def with_parsed(df: DataFrame, text_column: str, name: str = "_obj") -> DataFrame:
    """``df`` with a parsed-object column ``name`` (see :func:`parse_object`).

    The object is produced by a one-element generator.  Filters on columns
    derived from it (a rejection reason, say) are then evaluated against the
    parsed object instead of being rewritten over the raw text, so each
    message is parsed once and the generated code stays small.
    """
    return df.select("*", F.explode(F.array(parse_object(text_column))).alias(name))


def with_fields(df: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """``df`` plus one column per entry of ``fields``.

    The columns are produced together by a one-row generator, so each is
    computed once per row even when later filters and projections refer to it
    many times, and the code Spark generates for those stays small.
    """
    values = F.struct(*[c.alias(n) for n, c in fields.items()])
    return df.select("*", F.inline(F.array(values)))
