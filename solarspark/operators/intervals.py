"""Joining time windows with events that fall into them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def days_touched(start: Column, end: Column) -> Column:
    """The UTC days that hold any instant of [start, end), as an array; empty for an empty window."""
    last = F.timestamp_add("MICROSECOND", F.lit(-1), end).cast("date")
    return F.when(start < end, F.sequence(start.cast("date"), last)).otherwise(F.array().cast("array<date>"))


def join_windows(windows: DataFrame, events: DataFrame, start: str, end: str, time: str, keys=("site_id",)) -> DataFrame:
    """Every event with each window of the same keys that holds its time: start ≤ time < end.

    A window counts for every UTC day it touches and an event for its own, so the tables meet on
    keys and day and only then by range: windows may differ in length, overlap, or span midnight, and a site
    with many events spreads over its days. Each pair comes once; repeated rows pair repeatedly. Windows without
    an event and events without a window drop, as do rows with a null key or time. The columns of both tables follow
    the keys, so other names must differ.
    """
    by_day = windows.withColumn("_day", F.explode(days_touched(F.col(start), F.col(end))))
    dated = events.withColumn("_day", F.col(time).cast("date"))
    inside = (F.col(time) >= F.col(start)) & (F.col(time) < F.col(end))
    return by_day.join(dated, [*keys, "_day"]).where(inside).drop("_day")
