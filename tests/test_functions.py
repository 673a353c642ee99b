"""Column functions over small made-up values, including deliberately broken JSON."""

import datetime

import pytest

from tributary.functions import (
    as_text,
    day_prefix,
    field,
    is_missing,
    lenient_double,
    parse_object,
    parse_timestamp,
    strict_int,
    text_only,
    version_prefix,
)


def one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "value STRING")
    return df.select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, is_object",
    [
        ('{"a":1}', True),
        ("  {\"a\":1} ", True),
        ("{}", True),
        ("[1,2]", False),
        ('"text"', False),
        ("12", False),
        ("{bad", False),
        ('{"a":1} \n', True),
        ('{"a":[{"b":1}]}', True),
        ('{"a":1} xyz', False),
        ('{"a":1}{"b":2}', False),
        ('{"a":1}}', False),
        ('{"a":1}]', False),
        ('{"a":1},{"b":2}', False),
        ('{"a":1},null', False),
        ('{"a":1},"b":2', False),
        ('{"a":', False),
        ("", False),
        (None, False),
        ("not json at all", False),
    ],
)
def test_parse_object(spark, text, is_object):
    assert (one(spark, text, parse_object("value")) is not None) == is_object


def test_repeated_key_keeps_last_value(spark):
    assert one(spark, '{"a":1,"a":2}', as_text(field(parse_object("value"), "a"))) == "2"


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("12", 12),
        ('"12"', 12),
        ('"12\\n"', None),
        ('"-5"', -5),
        ('"+7"', 7),
        ('"007"', 7),
        ("2147483647", 2147483647),
        ("2147483648", None),
        ("99999999999999999999", None),
        ("1.5", None),
        ("5.0", None),
        ("1e3", None),
        ('"abc"', None),
        ('" 12"', None),
        ('""', None),
        ("null", None),
        ("true", None),
        ("{}", None),
    ],
)
def test_strict_int(spark, raw, expected):
    value = field(parse_object("value"), "x")
    assert one(spark, '{"x":' + raw + "}", strict_int(value)) == expected


def test_strict_int_64_bits(spark):
    value = field(parse_object("value"), "x")
    assert one(spark, '{"x":"2147483648"}', strict_int(value, 64)) == 2147483648
    assert one(spark, '{"x":9223372036854775808}', strict_int(value, 64)) is None


def test_missing_and_null(spark):
    value = field(parse_object("value"), "x")
    assert one(spark, "{}", is_missing(value)) is True
    assert one(spark, '{"x":null}', is_missing(value)) is True
    assert one(spark, '{"x":0}', is_missing(value)) is False


@pytest.mark.parametrize(
    "raw, expected",
    [("12.5", 12.5), ('"110.61"', 110.61), ("3", 3.0), ('"abc"', None), ('" 1"', None), ("null", None)],
)
def test_lenient_double(spark, raw, expected):
    value = field(parse_object("value"), "x")
    assert one(spark, '{"x":' + raw + "}", lenient_double(value)) == expected


def test_text_forms(spark):
    obj = parse_object("value")
    assert one(spark, '{"x":12}', as_text(field(obj, "x"))) == "12"
    assert one(spark, '{"x":12}', text_only(field(obj, "x"))) is None
    assert one(spark, '{"x":"  a b "}', as_text(field(obj, "x"))) == "  a b "
    assert one(spark, '{"pay.amt":"1.50"}', as_text(field(obj, "pay.amt"))) == "1.50"
    assert one(spark, '{"x":{"y":1}}', as_text(field(obj, "x"))) == '{"y":1}'


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-01-02 03:04:05", datetime.datetime(2024, 1, 2, 3, 4, 5)),
        ("2024-01-02 03:04:05.1", datetime.datetime(2024, 1, 2, 3, 4, 5, 100000)),
        ("2024-01-02 03:04:05.123", datetime.datetime(2024, 1, 2, 3, 4, 5, 123000)),
        ("2024-01-02 03:04:05.1234", None),
        ("2024-01-02T03:04:05", None),
        ("2024/01/02 03:04:05", None),
        ("2024-01-02", None),
        ("2024-02-30 00:00:00", None),
        ("2022", None),
        (None, None),
    ],
)
def test_parse_timestamp(spark, text, expected):
    assert one(spark, text, parse_timestamp("value")) == expected


def test_prefixes(spark):
    assert one(spark, "2021-11-22 10:34:34.136", day_prefix("value")) == "2021-11-22"
    assert one(spark, "2024-01-", day_prefix("value")) == "2024-01-"
    assert one(spark, "20211122103434136000001", version_prefix("value")) == "20211122103434136"
    assert one(spark, "short", version_prefix("value")) == "short"
