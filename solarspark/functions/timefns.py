"""Clock and calendar expressions.

UTC instants are ``timestamp_ntz`` values that hold UTC wall time, and site wall clocks are
``timestamp_ntz`` values too, so nothing here depends on the session time zone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offset timestamp text as the meters write it, e.g. "2022-10-02 03:00:00+11:00".
OFFSET_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def well_formed_offset_text(text) -> Column:
    return _col(text).rlike(OFFSET_TEXT_PATTERN)


def wall_clock(text) -> Column:
    """The wall-clock part of offset text, offset dropped; NULL when the text is malformed."""
    t = _col(text)
    return F.when(well_formed_offset_text(t), F.substring(t, 1, 19).try_cast("timestamp_ntz"))


def offset_minutes(text) -> Column:
    """The signed UTC offset of offset text in minutes; NULL when the text is malformed."""
    t = _col(text)
    sign = F.when(F.substring(t, 20, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = F.substring(t, 21, 2).cast("int") * 60 + F.substring(t, 24, 2).cast("int")
    return F.when(well_formed_offset_text(t) & wall_clock(t).isNotNull(), sign * minutes)


def add_minutes(ts, minutes) -> Column:
    """``ts`` plus a whole number of minutes; on ``timestamp_ntz`` this is plain clock arithmetic."""
    return F.timestamp_add("MINUTE", _col(minutes), _col(ts))


def utc_from_offset_text(text) -> Column:
    """The UTC instant of offset text: wall clock minus offset."""
    return add_minutes(wall_clock(text), -offset_minutes(text))


def to_local(utc_ts, tz) -> Column:
    """UTC wall time to the wall clock of zone ``tz`` (a column or a literal zone name)."""
    zone = F.lit(tz) if isinstance(tz, str) and "/" in tz else _col(tz)
    return F.convert_timezone(F.lit("UTC"), zone, _col(utc_ts))


def day_start(ts) -> Column:
    return _col(ts).cast("date").cast("timestamp_ntz")


def seconds_of_day(ts) -> Column:
    """Seconds since midnight of a ``timestamp_ntz``, fractional seconds kept."""
    t = _col(ts)
    # Clock fields of a timestamp_ntz are zone-free; differences of two of them are not in
    # every Spark version, so the seconds are rebuilt from the fields.
    return (F.hour(t) * 3600 + F.minute(t) * 60).cast("double") + F.extract(F.lit("SECOND"), t).cast("double")


def seconds_between(start, end) -> Column:
    """Seconds from one ``timestamp_ntz`` to another, fractions kept, whatever the session time zone."""
    return F.datediff(_col(end), _col(start)) * 86400 + seconds_of_day(end) - seconds_of_day(start)


def weekday_monday0(ts) -> Column:
    """Weekday with Monday 0 through Sunday 6."""
    return F.weekday(_col(ts)).cast("int")


def hour_in_range(hour, start: int, end: int) -> Column:
    """Hour predicate from ``start`` to ``end`` inclusive; it wraps midnight when start > end."""
    h = _col(hour)
    if start <= end:
        return h.between(start, end)
    return (h >= start) | (h <= end)


def cyclic(value, period: float, fn: str) -> Column:
    angle = F.lit(2 * math.pi) * _col(value) / F.lit(float(period))
    return F.sin(angle) if fn == "sin" else F.cos(angle)


def sin_doy(doy) -> Column:
    """sin(2π·doy/365); the period stays 365 in leap years."""
    return cyclic(doy, 365.0, "sin")


def cos_doy(doy) -> Column:
    return cyclic(doy, 365.0, "cos")


def nan_to_null(c) -> Column:
    """NaN marks a missing value in the feeds; Spark's aggregates skip NULL but not NaN."""
    x = _col(c)
    return F.nanvl(x, F.lit(None).cast("double"))


def is_present(c) -> Column:
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x)
