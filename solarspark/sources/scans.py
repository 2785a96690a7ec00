"""Bounded scans of the readings and forecast tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scan_readings(readings: DataFrame, site_id: int, start: str, end: str | None = None,
                  now: str | None = None) -> DataFrame:
    """One site's rows with start ≤ time < end; an open end takes ``now``, which must be given."""
    stop = end if end is not None else now
    if stop is None:
        raise ValueError("an open end needs an explicit 'now'")
    return readings.where((F.col("site_id") == F.lit(site_id))
                          & (F.col("time") >= F.lit(start).cast("timestamp_ntz"))
                          & (F.col("time") < F.lit(stop).cast("timestamp_ntz")))


def utc_text(iso: str) -> str:
    """'2022-02-12T00:00:00Z' to the UTC wall-clock text that casts to ``timestamp_ntz``."""
    return iso.replace("T", " ").rstrip("Z")
