"""Bar-time and landing-time expressions.

A landed bar time reads ``YYYY-MM-DD HH:MM:SS+HH:MM``: exchange-local wall time with
its UTC offset.  The bar's date is the wall-clock date, so the offset is dropped, never
applied; applying it would move some bars to the previous or next day and shift month
ends.  None of these expressions depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BAR_TS_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})([+-])(\d{2}):(\d{2})\z"

MICROS_PER_DAY = 86_400_000_000


def local_date(ts: Column) -> Column:
    """Exchange-local calendar date of a bar: its first ten characters; null if invalid.

    A plain cast parses dates without a pattern formatter, about twice as fast.
    """
    return F.substring(ts, 1, 10).try_cast("date")


def utc_date(instant: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(instant)
    days = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def parse_bar_ts(ts: Column) -> Column:
    """Split a bar time into local_ts, local_date, offset_minutes, utc_ts and bad.

    ``local_ts`` is the wall-clock time, a timestamp without time zone; ``utc_ts`` is the
    instant the bar time denotes.

    A time that does not match the form, or names an impossible date or time gives
    nulls and ``bad = true``.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(ts, BAR_TS_PATTERN, i).try_cast("int")

    matched = ts.rlike(BAR_TS_PATTERN)
    date = F.substring(ts, 1, 10).try_cast("date")
    hour, minute, second = part(4), part(5), part(6)
    off_h, off_m = part(8), part(9)
    sign = F.when(F.substring(ts, 20, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset = sign * (off_h * 60 + off_m)
    valid = (
        matched & date.isNotNull()
        & (hour < 24) & (minute < 60) & (second < 60)
        & (off_m < 60)
    )
    seconds = F.unix_date(date).cast("long") * 86400 + hour * 3600 + minute * 60 + second
    local_ts = F.when(valid, F.substring(ts, 1, 19).try_cast("timestamp_ntz"))
    epoch = seconds - offset.cast("long") * 60
    return F.struct(
        local_ts.alias("local_ts"),
        F.when(valid, date).alias("local_date"),
        F.when(valid, offset).cast("int").alias("offset_minutes"),
        F.when(valid, F.timestamp_seconds(epoch)).alias("utc_ts"),
        (~F.coalesce(valid, F.lit(False))).alias("bad"),
    )
