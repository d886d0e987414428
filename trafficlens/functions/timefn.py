"""Column functions for time keys, grids and calendar features.

All are built-in expressions (no UDFs), so they stay inside whole-stage codegen.
Grid arithmetic is done in integer microseconds since the epoch, which is exact
and independent of the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND

_UNITS = {
    "s": 1, "sec": 1, "second": 1, "seconds": 1,
    "t": 60, "min": 60, "minute": 60, "minutes": 60,
    "h": 3600, "hour": 3600, "hours": 3600,
    "d": 86400, "day": 86400, "days": 86400,
    "w": 604800, "week": 604800, "weeks": 604800,
}


def freq_seconds(freq: str | int | _dt.timedelta) -> int:
    """Parse a frequency such as ``'5min'``, ``'5T'``, ``'1h'``, ``'3 hours'`` or a timedelta."""
    if isinstance(freq, _dt.timedelta):
        return int(freq.total_seconds())
    if isinstance(freq, int):
        return freq
    text = freq.strip().lower().replace(" ", "")
    digits = ""
    while text and (text[0].isdigit()):
        digits += text[0]
        text = text[1:]
    unit = text or "s"
    if unit not in _UNITS:
        raise ValueError(f"unknown frequency unit in {freq!r}")
    seconds = int(digits or "1") * _UNITS[unit]
    if seconds <= 0:
        raise ValueError(f"frequency must be positive: {freq!r}")
    return seconds


def freq_micros(freq) -> int:
    return freq_seconds(freq) * MICROS_PER_SECOND


def ts_lit(value: str | _dt.datetime) -> Column:
    """A UTC timestamp literal from ``'yyyy-MM-dd HH:mm[:ss]'`` text or a datetime."""
    return F.lit(to_utc_datetime(value))


def to_utc_datetime(value: str | _dt.datetime | _dt.date) -> _dt.datetime:
    """Parse ``'yyyy-MM-dd[ HH:mm[:ss]]'`` (or take a datetime) as a UTC-aware datetime."""
    if isinstance(value, _dt.datetime):
        dt = value
    elif isinstance(value, _dt.date):
        dt = _dt.datetime(value.year, value.month, value.day)
    else:
        dt = _dt.datetime.fromisoformat(value.strip().replace("T", " "))
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=_dt.timezone.utc)
    return dt.astimezone(_dt.timezone.utc)


def snap_floor(ts: Column, freq) -> Column:
    """Round a timestamp down to the grid of ``freq`` (multiples since the epoch)."""
    step = freq_micros(freq)
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def snap_ceil(ts: Column, freq) -> Column:
    """Round a timestamp up to the grid; aligned values are unchanged."""
    step = freq_micros(freq)
    us = F.unix_micros(ts)
    rem = F.pmod(us, F.lit(step))
    return F.timestamp_micros(F.when(rem == 0, us).otherwise(us - rem + F.lit(step)))


def snap_nearest(ts: Column, freq) -> Column:
    """The nearest grid time; exactly halfway goes to the later grid time."""
    step = freq_micros(freq)
    us = F.unix_micros(ts) + F.lit(step // 2)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def minute_key(epoch_seconds: Column) -> Column:
    """Epoch seconds -> UTC minute key ``yyyy-MM-dd_HH-mm`` (needs a UTC session)."""
    return F.date_format(F.timestamp_seconds(epoch_seconds), "yyyy-MM-dd_HH-mm")


def minute_key_of(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd_HH-mm")


def dateminute(key: Column) -> Column:
    """``yyyy-MM-dd_HH-mm`` -> ``yyyyMMddHHmm`` as BIGINT (null when not numeric)."""
    return F.translate(key, "_-", "").try_cast("bigint")


def dateminute_ts(dm: Column) -> Column:
    """``yyyyMMddHHmm`` number -> TIMESTAMP, null when it is not a valid minute."""
    text = F.lpad(dm.cast("string"), 12, "0")
    valid = (dm >= F.lit(100001010000)) & (dm <= F.lit(999912312359))
    made = F.try_make_timestamp(
        F.substring(text, 1, 4).cast("int"),
        F.substring(text, 5, 2).cast("int"),
        F.substring(text, 7, 2).cast("int"),
        F.substring(text, 9, 2).cast("int"),
        F.substring(text, 11, 2).cast("int"),
        F.lit(0),
        F.lit("UTC"),
    )
    return F.when(valid, made)


def path_timestamp(path: Column) -> Column:
    """``.../streamedYYYY/MM/DD/HH-mm.bucket`` -> TIMESTAMP; null when not a valid time."""
    pattern = r"streamed(\d{4})/(\d{2})/(\d{2})/(\d{2})-(\d{2})\.bucket$"
    parts = [F.regexp_extract(path, pattern, i) for i in range(1, 6)]
    matched = path.rlike(pattern)
    made = F.try_make_timestamp(
        parts[0].cast("int"), parts[1].cast("int"), parts[2].cast("int"),
        parts[3].cast("int"), parts[4].cast("int"), F.lit(0), F.lit("UTC"),
    )
    return F.when(matched, made)


def is_weekday(ts: Column) -> Column:
    """True Monday to Friday (``weekday`` numbers Monday as 0)."""
    return F.weekday(ts) < 5


def weekday_id(ts: Column) -> Column:
    """0 for Monday through 6 for Sunday."""
    return F.weekday(ts)


def is_weekend(ts: Column) -> Column:
    return (F.weekday(ts) >= 5).cast("int")


def is_holiday(ts: Column, holiday_end) -> Column:
    """1 when ``ts`` is before midnight of ``holiday_end``, else 0."""
    return (ts < ts_lit(holiday_end)).cast("int")
