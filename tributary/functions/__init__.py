"""Column expressions shared by every job."""
from tributary.functions.json import (
    as_text,
    converts_to_int,
    field,
    is_missing,
    kind,
    lenient_double,
    parse_object,
    strict_int,
    text_only,
    text_to_integer,
    with_fields,
    with_parsed,
)
from tributary.functions.time import day_prefix, format_millis, parse_timestamp, stamp, version_prefix

__all__ = [
    "as_text",
    "converts_to_int",
    "day_prefix",
    "field",
    "format_millis",
    "is_missing",
    "kind",
    "lenient_double",
    "parse_object",
    "parse_timestamp",
    "stamp",
    "strict_int",
    "text_only",
    "text_to_integer",
    "version_prefix",
    "with_fields",
    "with_parsed",
]
