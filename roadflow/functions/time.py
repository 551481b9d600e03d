"""Time-of-day, weekday, bucket and date-list expressions.

All timestamps are zone-free (TIMESTAMP_NTZ). Bucket arithmetic uses
``timestampdiff``/``timestampadd`` in microseconds, which never consults the
session time zone, so every day has exactly 288 five-minute slots.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOTS_PER_DAY = 288
SLOT_MINUTES = 5
MICROS_PER_MINUTE = 60_000_000

# Day labels used in distribution folders and group names, Sunday = 0.
DAY_LABELS = ["0_Sun", "1_Mon", "2_Tue", "3_Wed", "4_Thur", "5_Fri", "6_Sat"]

EPOCH = "1970-01-01 00:00:00"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minute_of_day(ts: str | Column, slot_minutes: int = SLOT_MINUTES) -> Column:
    """Minutes since midnight, floored to a multiple of ``slot_minutes``."""
    t = _col(ts)
    m = F.hour(t) * 60 + F.minute(t)
    return (m - F.pmod(m, F.lit(slot_minutes))).cast("int")


def weekday(ts: str | Column, week_start: str = "sunday") -> Column:
    """Weekday number: Sunday 0 .. Saturday 6, or Monday 0 with ``week_start='monday'``."""
    d = F.dayofweek(_col(ts))  # 1 = Sunday
    if week_start == "sunday":
        return (d - 1).cast("int")
    if week_start == "monday":
        return F.pmod(d + 5, F.lit(7)).cast("int")
    raise ValueError(f"week_start must be 'sunday' or 'monday', not {week_start!r}")


def ntz(value: str | dt.datetime | dt.date) -> Column:
    """A TIMESTAMP_NTZ literal."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(value).cast("timestamp_ntz")


def bucket_start(ts: str | Column, width_minutes: int, origin: str = EPOCH) -> Column:
    """Start of the tumbling bucket of ``width_minutes`` that holds ``ts``.

    ``origin + floor((ts - origin) / width) * width``, in exact integer
    microseconds, so buckets of any width (35 minutes, 7 days) line up with
    the origin rather than with Spark's or another engine's default.
    """
    width = int(width_minutes) * MICROS_PER_MINUTE
    o = ntz(origin)
    diff = F.timestamp_diff("MICROSECOND", o, _col(ts))
    return F.timestamp_add("MICROSECOND", diff - F.pmod(diff, F.lit(width)), o)


def hour_start(ts: str | Column) -> Column:
    """``ts`` truncated to the hour, kept zone-free."""
    return bucket_start(ts, 60)


def slot_start(ts: str | Column) -> Column:
    """``ts`` floored to its five-minute slot."""
    return bucket_start(ts, SLOT_MINUTES)


def hhmm(minute: str | Column) -> Column:
    """Zero-padded ``HH:mm`` text for a minute of the day."""
    m = _col(minute)
    return F.format_string("%02d:%02d", F.floor(m / 60).cast("int"), F.pmod(m, F.lit(60)).cast("int"))


def parse_hhmm(text: str | Column) -> Column:
    """Minute of the day from ``HH:mm`` text."""
    t = _col(text)
    return (F.split(t, ":").getItem(0).cast("int") * 60 + F.split(t, ":").getItem(1).cast("int")).cast("int")


def hhmm_to_minute(text: str) -> int:
    hours, minutes = text.split(":")
    return int(hours) * 60 + int(minutes)


def _as_date(d: str | dt.date) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d).replace("/", "-"))


def on_dates(ts: str | Column, start: str | dt.date, end: str | dt.date,
             weekdays: Iterable[int] | None = None, step: int = 1) -> Column:
    """Predicate: the date of ``ts`` is in the inclusive range, on ``weekdays``, every ``step`` days.

    The range test is stated on ``ts`` itself so Parquet statistics can prune
    row groups; the weekday and step tests refine it.
    """
    a, b = _as_date(start), _as_date(end)
    t = _col(ts)
    pred = (t >= ntz(a)) & (t < ntz(b + dt.timedelta(days=1)))
    if weekdays is not None:
        pred = pred & weekday(t).isin(sorted({int(w) for w in weekdays}))
    if step != 1:
        pred = pred & (F.pmod(F.date_diff(F.to_date(t), F.lit(a)), F.lit(step)) == 0)
    return pred


def in_time_period(minute: str | Column, start: str, end: str) -> Column:
    """Slot minute within ``start``..``end`` (``HH:mm``), both ends included; wraps past midnight."""
    a, b = hhmm_to_minute(start), hhmm_to_minute(end)
    m = _col(minute)
    if a <= b:
        return (m >= a) & (m <= b)
    return (m >= a) | (m <= b)


def file_date(name: str | Column) -> Column:
    """The ``YYYY_MM_DD`` date embedded in a file name (first occurrence)."""
    return F.try_to_date(F.regexp_extract(_col(name), r"(\d{4}_\d{2}_\d{2})", 1), "yyyy_MM_dd")
