"""Solar forecast rows: valid times, horizons, issue windows, calendar and holiday features.

A forecast row is one issue time and one lead time.  Selecting a day's forecast run is a
half-open window on the issue time.  Backfilling many days joins their windows with the issue times
by site and day, and fetching every day's run needs no join at all: the window is shorter than a
day, so each row maps to at most one anchor day by arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarspark.functions import timefns as tf
from solarspark.operators.dimensions import holiday_dimension, normalized_region, site_dimension
from solarspark.operators.intervals import join_windows
from solarspark.operators.labels import issue_window
from solarspark.schemas import MEASURE_RENAMES, RAW_MEASURES

ID_COLUMNS = ("postcode", "provider_site_id", "periodtype")
# A day's forecast run is anchored at 07:00 UTC and issued from 15 to 10 minutes before it.
ANCHOR_HOUR = 7
WINDOW_START_BEFORE_MIN = 15
WINDOW_END_BEFORE_MIN = 10
# Lead times start at 10 minutes and run to 60·H + 5 minutes for a horizon of H hours.
FIRST_LEAD_MIN = 10


def horizon_bounds(hours: int) -> tuple[int, int]:
    return FIRST_LEAD_MIN, 60 * hours + 5


def valid_time(f: DataFrame | None = None):
    """Issue time plus lead minutes."""
    return tf.add_minutes("time", "forecasttimeoffset")


def forecast_valid_time(forecasts: DataFrame) -> DataFrame:
    return forecasts.select("site_id", "time", "forecasttimeoffset", valid_time().alias("valid_time"))


def filter_horizon(forecasts: DataFrame, hours: int = 16) -> DataFrame:
    """Rows with lead in [10, 60·hours + 5] minutes, both ends included; off-grid leads inside pass."""
    lo, hi = horizon_bounds(hours)
    return forecasts.where(F.col("forecasttimeoffset").between(lo, hi))


def filter_wrapping_hours(forecasts: DataFrame, hours: tuple[int, int] = (11, 1)) -> DataFrame:
    """Rows whose valid UTC hour lies in ``hours``, a range that may wrap midnight."""
    vt = valid_time()
    return (forecasts.where(tf.hour_in_range(F.hour(vt), *hours))
            .select("site_id", "time", "forecasttimeoffset", vt.alias("valid_time"), "ghi"))


def measure_columns(rename: bool = True, nan_as_null: bool = True) -> list:
    cols = []
    for m in RAW_MEASURES:
        c = tf.nan_to_null(m) if nan_as_null else F.col(m)
        cols.append(c.alias(MEASURE_RENAMES.get(m, m) if rename else m))
    return cols


def conform_columns(forecasts: DataFrame) -> DataFrame:
    """Formatted schema: identifiers dropped, cloud_opacity renamed, numbers as double, NaN kept."""
    return forecasts.select(
        "site_id", "time", F.col("forecasttimeoffset").cast("double").alias("forecasttimeoffset"),
        F.col("azimuth").cast("double"), F.col("zenith").cast("double"),
        *[F.col(m).cast("double").alias(MEASURE_RENAMES.get(m, m)) for m in RAW_MEASURES])


def cyclic_day_of_year(forecasts: DataFrame) -> DataFrame:
    """Distinct UTC valid dates with day of year and its sine and cosine (period 365)."""
    d = forecasts.select(valid_time().cast("date").alias("date")).distinct()
    doy = F.dayofyear("date")
    return d.select("date", doy.alias("doy"), tf.sin_doy(doy).alias("sin_doy"), tf.cos_doy(doy).alias("cos_doy"))


def time_of_day_columns(ts) -> list:
    s = tf.seconds_of_day(ts)
    return [tf.cyclic(s, 86400.0, "sin").alias("Day_sin"), tf.cyclic(s, 86400.0, "cos").alias("Day_cos")]


def cyclic_time_of_day(forecasts: DataFrame) -> DataFrame:
    """Distinct valid times with the sine and cosine of their UTC time of day."""
    v = forecasts.select(valid_time().alias("valid_time")).distinct()
    return v.select("valid_time", *time_of_day_columns("valid_time"))


def with_holiday_flag(rows: DataFrame, sites: DataFrame, holidays: DataFrame, ts: str) -> DataFrame:
    """Adds ``local_date`` (of ``ts`` in the site zone) and ``Is_Holiday`` (1.0 or 0.0).

    Both dimensions are bounded broadcasts, so the fact rows never shuffle for this.
    """
    dim = site_dimension(sites, ("tz", "region")).withColumnRenamed("region", "site_region")
    hol = holiday_dimension(holidays)
    with_site = rows.join(dim, "site_id", "left").withColumn("local_date", tf.to_local(ts, "tz").cast("date"))
    joined = with_site.join(
        hol, (normalized_region("site_region") == F.col("holiday_region")) & (F.col("local_date") == F.col("holiday_date")),
        "left")
    return (joined.withColumn("Is_Holiday", F.when(F.col("holiday_date").isNotNull(), 1.0).otherwise(0.0))
            .drop("tz", "site_region", "holiday_region", "holiday_date"))


def flag_holidays(forecasts: DataFrame, sites: DataFrame, holidays: DataFrame) -> DataFrame:
    rows = forecasts.select("site_id", "time", "forecasttimeoffset", valid_time().alias("valid_time"))
    return with_holiday_flag(rows, sites, holidays, "valid_time").select(
        "site_id", "time", "forecasttimeoffset", "valid_time", "local_date", "Is_Holiday")


def format_forecasts(forecasts: DataFrame, sites: DataFrame, holidays: DataFrame,
                     keep_ids: bool = True, day_of_week: bool = True, extra=()) -> DataFrame:
    """Re-key rows to valid time and add time-of-day, holiday and weekday features."""
    ids = list(ID_COLUMNS) if keep_ids else []
    rows = forecasts.select("site_id", *extra, valid_time().alias("time"), *ids, "azimuth", "zenith",
                            *measure_columns())
    flagged = with_holiday_flag(rows, sites, holidays, "time")
    cols = ["site_id", *extra, "time", *ids, "azimuth", "zenith",
            *[MEASURE_RENAMES.get(m, m) for m in RAW_MEASURES], *time_of_day_columns("time"), "Is_Holiday"]
    if day_of_week:
        cols.append(tf.weekday_monday0("time").cast("double").alias("Day_of_week"))
    return flagged.select(*cols)


def anchor_day(issue_ts="time", anchor_hour: int = ANCHOR_HOUR,
               start_before_min: int = WINDOW_START_BEFORE_MIN, end_before_min: int = WINDOW_END_BEFORE_MIN):
    """The day whose issue window [anchor − start, anchor − end) holds ``issue_ts``, else NULL."""
    t = tf._col(issue_ts)
    candidate = F.timestamp_add("MINUTE", F.lit(start_before_min - 60 * anchor_hour), t).cast("date")
    anchor = F.timestamp_add("HOUR", F.lit(anchor_hour), candidate.cast("timestamp_ntz"))
    inside = (t >= tf.add_minutes(anchor, F.lit(-start_before_min))) & (t < tf.add_minutes(anchor, F.lit(-end_before_min)))
    return F.when(inside, candidate)


def in_issue_window(forecasts: DataFrame, hours: int, **window) -> DataFrame:
    """Rows issued inside some day's window with lead inside the horizon, tagged with that day."""
    return filter_horizon(forecasts, hours).withColumn("anchor", anchor_day("time", **window)).where(
        F.col("anchor").isNotNull())


def fetch_forecasts(forecasts: DataFrame, sites: DataFrame, holidays: DataFrame, hours: int = 24) -> DataFrame:
    """Every anchor day's forecast run for every site, cut to ``hours`` and formatted."""
    run = in_issue_window(forecasts, hours)
    return format_forecasts(run, sites, holidays, keep_ids=False, day_of_week=False, extra=("anchor",))


def backfill_forecasts(days: DataFrame, forecasts: DataFrame, sites: DataFrame, holidays: DataFrame,
                       hours: int = 16) -> DataFrame:
    """For each (site_id, date) in ``days``, that site's run issued in the day's window, formatted.

    ``date`` in the result is the anchor day of the window.
    """
    return forecasts_in_windows(issue_window(days.select("site_id", "date").distinct()), forecasts, sites, holidays, hours)


def forecasts_in_windows(windows: DataFrame, forecasts: DataFrame, sites: DataFrame, holidays: DataFrame,
                         hours: int = 16) -> DataFrame:
    """For each (site_id, date) of ``windows``, the forecasts issued from ``window_start`` to before ``window_end``.

    The windows may differ from day to day, as those of ``issue_window`` for other hours do; a row issued
    in several windows belongs to each of their days.
    """
    wanted = windows.select("site_id", F.col("date").alias("anchor"), "window_start", "window_end")
    run = join_windows(wanted, filter_horizon(forecasts, hours), "window_start", "window_end", "time")
    return (format_forecasts(run, sites, holidays, keep_ids=False, day_of_week=False, extra=("anchor",))
            .withColumnRenamed("anchor", "date"))


def scan_forecasts(forecasts: DataFrame, start: str, end: str) -> DataFrame:
    """Rows issued in [start, end); the bounds reach the Parquet scan as pushed filters.

    In an archive partitioned by ``issue_date``, only the days of the window are read.
    """
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    if "issue_date" in forecasts.columns:
        forecasts = forecasts.where(F.col("issue_date").between(lo.cast("date"), hi.cast("date")))
    return forecasts.where((F.col("time") >= lo) & (F.col("time") < hi))


# DuckDB statements of the same results, for tests.
def _nn(m: str) -> str:
    return f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END"


_MEASURES_FORMATTED_SQL = ", ".join(f"{_nn(m)} AS {MEASURE_RENAMES.get(m, m)}" for m in RAW_MEASURES)
_VALID = "(time + to_minutes(forecasttimeoffset))"
_VALID_F = "(f.time + to_minutes(f.forecasttimeoffset))"
_LOCAL = "timezone(s.tz, timezone('UTC', {ts}))"
_HOLIDAYS_SQL = "SELECT DISTINCT upper(trim(region)) AS region, date FROM holidays"


def _formatted_sql(where: str, extra: str = "") -> str:
    return f"""
SELECT f.site_id{extra}, {_VALID_F} AS vt,
       f.postcode, f.provider_site_id, f.periodtype, f.azimuth, f.zenith,
       {', '.join(f"{_nn('f.' + m)} AS {MEASURE_RENAMES.get(m, m)}" for m in RAW_MEASURES)},
       s.tz, upper(trim(s.region)) AS region
FROM solar_forecasts f LEFT JOIN sites s ON f.site_id = s.site_id
{where}
"""


def _with_features_sql(inner: str, extra: str, ids: bool, dow: bool) -> str:
    id_cols = "postcode, provider_site_id, periodtype, " if ids else ""
    dow_col = ", CAST(isodow(vt) - 1 AS DOUBLE) AS Day_of_week" if dow else ""
    m = ", ".join(MEASURE_RENAMES.get(x, x) for x in RAW_MEASURES)
    return f"""
SELECT site_id{extra}, vt AS time, {id_cols}azimuth, zenith, {m},
  sin(2 * pi() * (epoch(vt) - epoch(CAST(CAST(vt AS DATE) AS TIMESTAMP))) / 86400.0) AS Day_sin,
  cos(2 * pi() * (epoch(vt) - epoch(CAST(CAST(vt AS DATE) AS TIMESTAMP))) / 86400.0) AS Day_cos,
  CASE WHEN EXISTS (SELECT 1 FROM ({_HOLIDAYS_SQL}) h WHERE h.region = x.region
        AND h.date = CAST(timezone(x.tz, timezone('UTC', x.vt)) AS DATE)) THEN 1.0 ELSE 0.0 END AS Is_Holiday{dow_col}
FROM ({inner}) x
"""


_ANCHOR = "CAST(f.time - INTERVAL 405 MINUTE AS DATE)"
_IN_WINDOW = (f"f.time >= CAST({_ANCHOR} AS TIMESTAMP) + INTERVAL 405 MINUTE "
              f"AND f.time < CAST({_ANCHOR} AS TIMESTAMP) + INTERVAL 410 MINUTE")

FORECAST_SQL = {
    "forecast_valid_time": f"SELECT site_id, time, forecasttimeoffset, {_VALID} AS valid_time FROM solar_forecasts",
    "filter_horizon": "SELECT * FROM solar_forecasts WHERE forecasttimeoffset BETWEEN 10 AND 965",
    "filter_wrapping_hours": f"""
SELECT site_id, time, forecasttimeoffset, {_VALID} AS valid_time, ghi FROM solar_forecasts
WHERE hour({_VALID}) <= 1 OR hour({_VALID}) >= 11""",
    "conform_columns": f"""
SELECT site_id, time, CAST(forecasttimeoffset AS DOUBLE) AS forecasttimeoffset, azimuth, zenith,
  {', '.join(f"{m} AS {MEASURE_RENAMES.get(m, m)}" for m in RAW_MEASURES)} FROM solar_forecasts""",
    "cyclic_day_of_year": f"""
SELECT date, CAST(dayofyear(date) AS INTEGER) AS doy, sin(2 * pi() * dayofyear(date) / 365.0) AS sin_doy,
  cos(2 * pi() * dayofyear(date) / 365.0) AS cos_doy
FROM (SELECT DISTINCT CAST({_VALID} AS DATE) AS date FROM solar_forecasts) d""",
    "cyclic_time_of_day": f"""
SELECT valid_time,
  sin(2 * pi() * (epoch(valid_time) - epoch(CAST(CAST(valid_time AS DATE) AS TIMESTAMP))) / 86400.0) AS Day_sin,
  cos(2 * pi() * (epoch(valid_time) - epoch(CAST(CAST(valid_time AS DATE) AS TIMESTAMP))) / 86400.0) AS Day_cos
FROM (SELECT DISTINCT {_VALID} AS valid_time FROM solar_forecasts) v""",
    "flag_holidays": f"""
SELECT x.site_id, x.time, x.forecasttimeoffset, x.valid_time, x.local_date,
  CASE WHEN EXISTS (SELECT 1 FROM ({_HOLIDAYS_SQL}) h WHERE h.region = x.region AND h.date = x.local_date)
       THEN 1.0 ELSE 0.0 END AS Is_Holiday
FROM (SELECT f.site_id, f.time, f.forecasttimeoffset, {_VALID_F} AS valid_time,
        CAST(timezone(s.tz, timezone('UTC', f.time + to_minutes(f.forecasttimeoffset))) AS DATE) AS local_date,
        upper(trim(s.region)) AS region
      FROM solar_forecasts f LEFT JOIN sites s ON f.site_id = s.site_id) x""",
    "format_forecasts": _with_features_sql(_formatted_sql(""), "", True, True),
    "fetch_forecasts": _with_features_sql(
        _formatted_sql(f"WHERE f.forecasttimeoffset BETWEEN 10 AND 1445 AND {_IN_WINDOW}", f", {_ANCHOR} AS anchor"),
        ", anchor", False, False),
    "scan_forecasts": """
SELECT * FROM solar_forecasts
WHERE time >= TIMESTAMP '2022-12-01 00:00:00' AND time < TIMESTAMP '2023-03-01 00:00:00'""",
}


def backfill_forecasts_sql(days_sql: str) -> str:
    inner = _formatted_sql(
        f"WHERE f.forecasttimeoffset BETWEEN 10 AND 965 AND {_IN_WINDOW} "
        f"AND EXISTS (SELECT 1 FROM ({days_sql}) d WHERE d.site_id = f.site_id AND d.date = {_ANCHOR})",
        f", {_ANCHOR} AS date")
    return _with_features_sql(inner, ", date", False, False)
