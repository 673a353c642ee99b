"""Time and prefix columns derived from message text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd HH:mm:ss with up to three optional fraction digits.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text: Column | str) -> Column:
    """Zoneless timestamp from ``yyyy-MM-dd HH:mm:ss[.SSS]`` text.

    Any other form (a bare day, ``/`` separators, a ``T`` separator, more
    fraction digits, an impossible date) gives NULL instead of an error.
    """
    text = _col(text)
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))


def day_prefix(text: Column | str) -> Column:
    """First 10 characters of a time string: the day partition value.

    The text is not validated as a date, so the day of an unparsable time is
    still its prefix.
    """
    return F.substring(_col(text), 1, 10)


def version_prefix(order_id: Column | str) -> Column:
    """First 17 characters of an order id, ``yyyyMMddHHmmssSSS``: a fixed-width
    text version whose text order is time order."""
    return F.substring(_col(order_id), 1, 17)


def format_millis(ts: Column | str) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss.SSS`` text."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss.SSS")


def stamp(load_time: object | None = None) -> Column:
    """The load time column: a caller-supplied value, so runs can be compared,
    or the current local time."""
    if load_time is None:
        return F.localtimestamp()
    return F.lit(load_time).cast("timestamp_ntz")
