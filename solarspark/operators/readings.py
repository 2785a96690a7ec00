"""Meter readings: current revisions, PV channels, cleaning, local clocks and site attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarspark.functions import timefns as tf
from solarspark.functions.labels import threshold_label
from solarspark.functions.solar import daytime
from solarspark.operators.dimensions import bounded_broadcast, site_dimension

KEYS = ("site_id", "time")
VALUE_COLUMNS = ("pv_1", "pv_2", "pv_3_nc", "load_kw")

# The labelling range of local days, half-open.
DATE_RANGE = ("2022-06-01", "2023-08-30")
# Local midday hours, inclusive.
MIDDAY_HOURS = (11, 16)


def current_readings(readings: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per (site_id, time): the revision received last.

    Rows tied on ``received_at`` are ordered by the value columns with NULL and NaN lowest.  One
    aggregation over the full key, so a hot site spreads over all its instants.
    """
    values = [c for c in VALUE_COLUMNS if c in readings.columns]
    others = [c for c in readings.columns if c not in keys]
    order = F.struct(F.col("received_at").alias("r"), *[tf.nan_to_null(c).alias(f"k{i}") for i, c in enumerate(values)])
    best = F.max(F.struct(order.alias("order"), F.struct(*others).alias("row"))).alias("best")
    return readings.groupBy(*keys).agg(best).select(*keys, *[F.col(f"best.row.{c}").alias(c) for c in others])


def pv_channels(columns: Sequence[str]) -> list[str]:
    """PV channel columns: names containing 'pv' and not '_nc', case-sensitive."""
    channels = [c for c in columns if "pv" in c and "_nc" not in c]
    if not channels:
        raise ValueError(f"no PV channel among columns {list(columns)}")
    return channels


def select_pv_channels(readings: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    return readings.select(*keys, *[c for c in pv_channels(readings.columns) if c not in keys])


def drop_incomplete_readings(readings: DataFrame, channels: Sequence[str] | None = None) -> DataFrame:
    """Drop a row when any PV channel is NULL or NaN."""
    channels = list(channels or pv_channels(readings.columns))
    cond = F.lit(True)
    for c in channels:
        cond = cond & tf.is_present(c)
    return readings.where(cond)


def fill_missing(readings: DataFrame, value: float = 0.0) -> DataFrame:
    """Every remaining NULL or NaN in a floating-point column becomes ``value``."""
    doubles = [f.name for f in readings.schema.fields if f.dataType.typeName() in ("double", "float")]
    return readings.select(*[
        F.when(tf.is_present(c), F.col(c)).otherwise(F.lit(value)).alias(c) if c in doubles else F.col(c)
        for c in readings.columns])


def total_pv(readings: DataFrame, channels: Sequence[str] | None = None, name: str = "pv_all") -> DataFrame:
    """Row-wise sum of the PV channels; negative night values and spikes are summed as they are."""
    channels = list(channels or pv_channels(readings.columns))
    total = F.lit(0.0)
    for c in channels:
        total = total + F.col(c)
    return readings.withColumn(name, total)


def with_local_parts(readings: DataFrame) -> DataFrame:
    """Local wall clock from the offset text in ``dates``, and its day and hour."""
    wall = tf.wall_clock("dates")
    return readings.withColumns({"local_time": wall, "date": wall.cast("date"), "hour": F.hour(wall)})


def filter_date_range(readings: DataFrame, start: str = DATE_RANGE[0], end: str = DATE_RANGE[1]) -> DataFrame:
    """Rows whose local day lies in [start, end).

    A local day can begin up to 14 hours before or after the same UTC day, so a UTC bound on
    ``time`` one day wider on each side lets the scan skip row groups outside the range.
    """
    local_day = tf.wall_clock("dates").cast("date")
    utc_lo = F.lit(start).cast("date") - F.expr("INTERVAL 1 DAY")
    utc_hi = F.lit(end).cast("date") + F.expr("INTERVAL 1 DAY")
    return readings.where(
        (F.col("time") >= utc_lo.cast("timestamp_ntz")) & (F.col("time") < utc_hi.cast("timestamp_ntz"))
        & (local_day >= F.lit(start).cast("date")) & (local_day < F.lit(end).cast("date")))


def filter_midday(readings: DataFrame, hours: tuple[int, int] = MIDDAY_HOURS) -> DataFrame:
    """Rows whose local hour, from the wall clock in ``dates``, lies in ``hours`` inclusive."""
    return readings.where(tf.hour_in_range(F.hour(tf.wall_clock("dates")), *hours))


def calendar_parts(readings: DataFrame) -> DataFrame:
    """Local day, hour, month and day of year of each reading's wall clock."""
    wall = tf.wall_clock("dates")
    return readings.select(
        "site_id", "time", wall.cast("date").alias("date"), F.hour(wall).alias("hour"),
        F.month(wall).alias("month"), F.dayofyear(wall).alias("doy"))


def day_of_week(readings: DataFrame) -> DataFrame:
    """Weekday of the UTC instant, Monday 0 to Sunday 6."""
    return readings.select("site_id", "time", tf.weekday_monday0("time").alias("week_day"))


def parse_timestamps(readings: DataFrame) -> DataFrame:
    """Wall clock, offset and UTC instant from the offset text in ``dates``."""
    return readings.select(
        "site_id", "time", tf.wall_clock("dates").alias("local_time"),
        tf.offset_minutes("dates").alias("offset_minutes"), tf.utc_from_offset_text("dates").alias("utc_time"))


def flag_daytime(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """``day_flag``: the sun is above the horizon at the site; NULL without a site position."""
    dim = site_dimension(sites, ("lat", "lon"))
    return (readings.select("site_id", "time").join(dim, "site_id", "left")
            .select("site_id", "time", daytime("time", "lat", "lon").alias("day_flag")))


def attach_site_config(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Site zone, position, region (as stored) and capacity next to each reading."""
    dim = site_dimension(sites, ("tz", "lat", "lon", "region", "capacity_kw"))
    return (readings.select("site_id", "time").join(dim, "site_id", "left")
            .select("site_id", "time", "tz", "lat", "lon", "region", "capacity_kw"))


def prepare_readings(current: DataFrame, sites: DataFrame) -> DataFrame:
    """Complete readings with their total, UTC weekday and daytime flag.

    ``dates`` becomes the local wall clock; the site position comes from a bounded broadcast.
    """
    channels = pv_channels(current.columns)
    complete = total_pv(drop_incomplete_readings(current, channels), channels)
    dim = site_dimension(sites, ("lat", "lon"))
    return (complete.join(dim, "site_id", "left")
            .select("site_id", "time", tf.wall_clock("dates").alias("dates"), "pv_all",
                    tf.weekday_monday0("time").alias("week_day"),
                    daytime("time", "lat", "lon").alias("day_flag")))


def complete_totals(current: DataFrame) -> DataFrame:
    """Complete readings with ``pv_all``, their local wall clock, day and hour; no site join."""
    channels = pv_channels(current.columns)
    return with_local_parts(total_pv(drop_incomplete_readings(current, channels), channels))


def bucket_start(ts, minutes: int = 5):
    """Start of the ``minutes``-long UTC bucket holding ``ts``; buckets start at whole multiples."""
    minute_of_day = F.floor(tf.seconds_of_day(ts) / F.lit(60.0))
    start = (F.floor(minute_of_day / F.lit(minutes)) * F.lit(minutes)).cast("int")
    return tf.add_minutes(tf.day_start(ts), start)


def resample_readings(current: DataFrame, minutes: int = 5) -> DataFrame:
    """Mean of present values per (site, bucket), and the bucket's row count."""
    return (current.groupBy("site_id", bucket_start("time", minutes).alias("time"))
            .agg(*[F.avg(tf.nan_to_null(c)).alias(c) for c in VALUE_COLUMNS], F.count(F.lit(1)).alias("n_rows")))


def threshold_label_readings(prepared: DataFrame, fraction: float = 0.3) -> DataFrame:
    """Label each reading against ``fraction`` of its site's largest total.

    The site peaks are broadcast if they fit the bound, so readings aren't shuffled by site.
    """
    peaks = prepared.groupBy("site_id").agg((F.max("pv_all") * F.lit(fraction)).alias("threshold"))
    return (prepared.join(bounded_broadcast(peaks), "site_id")
            .select("site_id", "time", "pv_all", threshold_label("pv_all", "threshold").alias("label")))


# DuckDB statements of the same results over the raw tables (registered as views), for tests.
CURRENT_READINGS_SQL = """
SELECT site_id, time, dates, pv_1, pv_2, pv_3_nc, load_kw, received_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY site_id, time
    ORDER BY received_at DESC,
      CASE WHEN isnan(pv_1) THEN NULL ELSE pv_1 END DESC NULLS LAST,
      CASE WHEN isnan(pv_2) THEN NULL ELSE pv_2 END DESC NULLS LAST,
      CASE WHEN isnan(pv_3_nc) THEN NULL ELSE pv_3_nc END DESC NULLS LAST,
      CASE WHEN isnan(load_kw) THEN NULL ELSE load_kw END DESC NULLS LAST) AS rn
  FROM pv_readings) WHERE rn = 1
"""

PREPARED_SQL = f"""
SELECT site_id, time, CAST(substr(dates, 1, 19) AS TIMESTAMP) AS local_time,
       CAST(CAST(substr(dates, 1, 19) AS TIMESTAMP) AS DATE) AS date,
       hour(CAST(substr(dates, 1, 19) AS TIMESTAMP)) AS hour, pv_1 + pv_2 AS pv_all
FROM ({CURRENT_READINGS_SQL}) c
WHERE pv_1 IS NOT NULL AND NOT isnan(pv_1) AND pv_2 IS NOT NULL AND NOT isnan(pv_2)
"""

SELECT_PV_CHANNELS_SQL = "SELECT site_id, time, pv_1, pv_2 FROM pv_readings"

DROP_INCOMPLETE_READINGS_SQL = """
SELECT * FROM pv_readings
WHERE pv_1 IS NOT NULL AND NOT isnan(pv_1) AND pv_2 IS NOT NULL AND NOT isnan(pv_2)
"""

FILL_MISSING_SQL = f"""
SELECT site_id, time, dates, pv_1, pv_2,
       CASE WHEN pv_3_nc IS NULL OR isnan(pv_3_nc) THEN 0.0 ELSE pv_3_nc END AS pv_3_nc,
       CASE WHEN load_kw IS NULL OR isnan(load_kw) THEN 0.0 ELSE load_kw END AS load_kw, received_at
FROM ({DROP_INCOMPLETE_READINGS_SQL}) d
"""

TOTAL_PV_SQL = f"SELECT site_id, time, pv_all FROM ({PREPARED_SQL}) p"

FILTER_DATE_RANGE_SQL = f"""
SELECT * FROM ({CURRENT_READINGS_SQL}) c
WHERE CAST(substr(dates, 1, 19) AS DATE) >= DATE '2022-06-01'
  AND CAST(substr(dates, 1, 19) AS DATE) < DATE '2023-08-30'
"""

FILTER_MIDDAY_SQL = f"""
SELECT * FROM ({CURRENT_READINGS_SQL}) c
WHERE hour(CAST(substr(dates, 1, 19) AS TIMESTAMP)) BETWEEN 11 AND 16
"""

CALENDAR_PARTS_SQL = f"""
SELECT site_id, time, CAST(substr(dates, 1, 19) AS DATE) AS date,
       CAST(hour(CAST(substr(dates, 1, 19) AS TIMESTAMP)) AS INTEGER) AS hour,
       CAST(month(CAST(substr(dates, 1, 19) AS TIMESTAMP)) AS INTEGER) AS month,
       CAST(dayofyear(CAST(substr(dates, 1, 19) AS TIMESTAMP)) AS INTEGER) AS doy
FROM ({CURRENT_READINGS_SQL}) c
"""

DAY_OF_WEEK_SQL = f"""
SELECT site_id, time, CAST(isodow(time) - 1 AS INTEGER) AS week_day FROM ({CURRENT_READINGS_SQL}) c
"""

PARSE_TIMESTAMPS_SQL = r"""
SELECT site_id, time,
  CASE WHEN ok THEN CAST(substr(dates, 1, 19) AS TIMESTAMP) END AS local_time,
  CASE WHEN ok THEN CAST((CASE WHEN substr(dates, 20, 1) = '-' THEN -1 ELSE 1 END)
       * (CAST(substr(dates, 21, 2) AS INTEGER) * 60 + CAST(substr(dates, 24, 2) AS INTEGER)) AS INTEGER) END
       AS offset_minutes,
  CASE WHEN ok THEN CAST(substr(dates, 1, 19) AS TIMESTAMP)
       - to_minutes((CASE WHEN substr(dates, 20, 1) = '-' THEN -1 ELSE 1 END)
       * (CAST(substr(dates, 21, 2) AS INTEGER) * 60 + CAST(substr(dates, 24, 2) AS INTEGER))) END AS utc_time
FROM (SELECT *, regexp_full_match(dates, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}')
                AND TRY_CAST(substr(dates, 1, 19) AS TIMESTAMP) IS NOT NULL AS ok FROM pv_readings) r
"""

ATTACH_SITE_CONFIG_SQL = f"""
SELECT c.site_id, c.time, s.tz, s.lat, s.lon, s.region, s.capacity_kw
FROM ({CURRENT_READINGS_SQL}) c LEFT JOIN sites s ON c.site_id = s.site_id
"""

RESAMPLE_READINGS_SQL = f"""
SELECT site_id, time_bucket(INTERVAL 5 MINUTE, time) AS time,
  avg(CASE WHEN isnan(pv_1) THEN NULL ELSE pv_1 END) AS pv_1,
  avg(CASE WHEN isnan(pv_2) THEN NULL ELSE pv_2 END) AS pv_2,
  avg(CASE WHEN isnan(pv_3_nc) THEN NULL ELSE pv_3_nc END) AS pv_3_nc,
  avg(CASE WHEN isnan(load_kw) THEN NULL ELSE load_kw END) AS load_kw,
  count(*) AS n_rows
FROM ({CURRENT_READINGS_SQL}) c GROUP BY 1, 2
"""

THRESHOLD_LABEL_SQL = f"""
WITH p AS ({PREPARED_SQL}), t AS (SELECT site_id, 0.3 * max(pv_all) AS threshold FROM p GROUP BY site_id)
SELECT p.site_id, p.time, p.pv_all, CASE WHEN p.pv_all >= t.threshold THEN '1' ELSE '0' END AS label
FROM p JOIN t USING (site_id)
"""
