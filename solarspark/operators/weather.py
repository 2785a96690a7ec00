"""Daily weather features from forecast rows.

Sixty statistics per site and day (mean, maximum and minimum of ten measures over the whole day
and over the window hours) plus calendar means.  They come from one conditional aggregate, a
single shuffle on (site_id, date) after a map-side partial aggregate; the six-table outer join
is kept as ``merge_daily_tables`` and yields the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarspark.functions import timefns as tf
from solarspark.operators.dimensions import site_dimension
from solarspark.operators.forecasts import (FORECAST_SQL, _nn, filter_horizon, measure_columns,
                                             valid_time)
from solarspark.schemas import CALENDAR_MEANS, DAILY_STATS, MEASURE_RENAMES, MEASURES, RAW_MEASURES

# Day-ahead runs are issued at 06:45 UTC; the selection is the half-open time of day below.
DAY_AHEAD_ISSUE = ("06:45:00", "06:50:00")
DAY_AHEAD_HOURS = 16
# Window ("mid") hours of the UTC clock, inclusive; the range wraps midnight.
MID_HOURS_UTC = (11, 1)
# Window hours of a site's local clock, inclusive.
MID_HOURS_LOCAL = (11, 13)

_AGGS = {"avg": F.avg, "max": F.max, "min": F.min}


def _seconds(hms: str) -> int:
    h, m, s = (int(x) for x in hms.split(":"))
    return h * 3600 + m * 60 + s


def day_ahead_rows(forecasts: DataFrame, issue=DAY_AHEAD_ISSUE, hours: int = DAY_AHEAD_HOURS) -> DataFrame:
    """Rows issued at a UTC time of day in [issue[0], issue[1]) with lead in the horizon.

    Output: site_id, t (valid time) and the ten formatted measures, NaN as NULL.
    """
    sod = tf.seconds_of_day("time")
    rows = filter_horizon(forecasts, hours).where((sod >= _seconds(issue[0])) & (sod < _seconds(issue[1])))
    return rows.select("site_id", valid_time().alias("t"), *measure_columns())


def raw_rows(forecasts: DataFrame) -> DataFrame:
    """Every row keyed by its issue time, lead not applied, raw measure names, NaN as NULL."""
    return forecasts.select("site_id", F.col("time").alias("t"), *measure_columns(rename=False))


def local_rows(rows: DataFrame, sites: DataFrame) -> DataFrame:
    """``t`` moved to the wall clock of the site zone; rows of unknown sites drop."""
    dim = site_dimension(sites, ("tz",))
    return rows.join(dim, "site_id", "inner").withColumn("t", tf.to_local("t", "tz")).drop("tz")


def daily_statistics(rows: DataFrame, measures=MEASURES, mid_hours=MID_HOURS_UTC) -> DataFrame:
    """One row per (site_id, date of t): the six statistic structs, calendar means, mid row count."""
    hour = F.hour("t")
    doy = F.dayofyear("t")
    mid = tf.hour_in_range(hour, *mid_hours)
    rows = rows.select("site_id", F.col("t").cast("date").alias("date"), *measures,
                       mid.alias("_mid"), F.month("t").alias("month"), hour.alias("hour"), doy.alias("doy"),
                       tf.sin_doy(doy).alias("sin_doy"), tf.cos_doy(doy).alias("cos_doy"))
    stats = {}
    for name, fn, mid_only in DAILY_STATS:
        stats[name] = F.struct(*[
            _AGGS[fn](F.when(F.col("_mid"), F.col(m)) if mid_only else F.col(m)).alias(m) for m in measures]).alias(name)
    cal = [F.avg(c).cast("double").alias(c) for c in CALENDAR_MEANS]
    agg = rows.groupBy("site_id", "date").agg(
        stats["mean"], *cal, *[stats[n] for n, _, _ in DAILY_STATS[1:]],
        F.count(F.when(F.col("_mid"), F.lit(1))).alias("n_mid"))
    return agg


FEATURE_COLUMNS = ["site_id", "date", "mean", *CALENDAR_MEANS, "max", "min", "mean_mid", "max_mid", "min_mid"]


def daily_weather_features(forecasts: DataFrame) -> DataFrame:
    """Day-ahead forecast rows to one row per site and UTC day of valid time."""
    return daily_statistics(day_ahead_rows(forecasts)).select(*FEATURE_COLUMNS)


def daily_weather_features_raw(forecasts: DataFrame) -> DataFrame:
    """The statistics over every raw row, grouped by issue time, raw measure names."""
    return daily_statistics(raw_rows(forecasts), measures=RAW_MEASURES).select(*FEATURE_COLUMNS)


def daily_weather_features_local(forecasts: DataFrame, sites: DataFrame) -> DataFrame:
    """The statistics on each site's local day, window hours 11 to 13 local."""
    rows = local_rows(day_ahead_rows(forecasts), sites)
    return daily_statistics(rows, mid_hours=MID_HOURS_LOCAL).select(*FEATURE_COLUMNS)


def flat(stat: str, measures=MEASURES) -> list:
    """Struct fields of one statistic as flat columns named m_stat."""
    return [F.col(f"{stat}.{m}").alias(f"{m}_{stat}") for m in measures]


def daily_mean(forecasts: DataFrame) -> DataFrame:
    return daily_statistics(day_ahead_rows(forecasts)).select("site_id", "date", *flat("mean"), *CALENDAR_MEANS)


def daily_extremes(forecasts: DataFrame) -> DataFrame:
    return daily_statistics(day_ahead_rows(forecasts)).select("site_id", "date", *flat("max"), *flat("min"))


def daily_window_stats(forecasts: DataFrame) -> DataFrame:
    """Window-hour statistics for days that have window rows."""
    return (daily_statistics(day_ahead_rows(forecasts)).where(F.col("n_mid") > 0)
            .select("site_id", "date", *flat("mean_mid"), *flat("max_mid"), *flat("min_mid")))


def daily_tables(rows: DataFrame, measures=MEASURES, mid_hours=MID_HOURS_UTC) -> list[DataFrame]:
    """The six separate daily tables, flat columns, each keyed on (site_id, date)."""
    hour = F.hour("t")
    doy = F.dayofyear("t")
    base = rows.select("site_id", F.col("t").cast("date").alias("date"), *measures,
                       F.month("t").alias("month"), hour.alias("hour"), doy.alias("doy"),
                       tf.sin_doy(doy).alias("sin_doy"), tf.cos_doy(doy).alias("cos_doy"),
                       tf.hour_in_range(hour, *mid_hours).alias("_mid"))
    mid = base.where("_mid")
    out = []
    for name, fn, mid_only in DAILY_STATS:
        src = mid if mid_only else base
        aggs = [_AGGS[fn](m).alias(f"{m}_{name}") for m in measures]
        if name == "mean":
            aggs += [F.avg(c).cast("double").alias(c) for c in CALENDAR_MEANS]
        out.append(src.groupBy("site_id", "date").agg(*aggs))
    return out


def split_statistics(stats: DataFrame, measures=MEASURES) -> list[DataFrame]:
    """The tables of ``daily_tables`` from stored ``daily_statistics``; days without window rows have no window tables."""
    out = []
    for name, _, mid_only in DAILY_STATS:
        rows = stats.where(F.col("n_mid") > 0) if mid_only else stats
        out.append(rows.select("site_id", "date", *flat(name, measures), *(CALENDAR_MEANS if name == "mean" else [])))
    return out


def merge_daily_tables(tables: list[DataFrame], keys=("site_id", "date"), measures=MEASURES) -> DataFrame:
    """Full outer join of keyed daily tables; flat m_stat columns regrouped into structs."""
    merged = reduce(lambda a, b: a.join(b, list(keys), "full_outer"), tables)
    structs = [F.struct(*[F.col(f"{m}_{name}").alias(m) for m in measures]).alias(name) for name, _, _ in DAILY_STATS]
    return merged.select(*keys, structs[0], *CALENDAR_MEANS, *structs[1:])


# DuckDB statements of the same results, for tests.
def _daily_sql(rows_sql: str, measures, mid: str) -> str:
    parts = []
    for name, fn, mid_only in DAILY_STATS:
        fields = ", ".join(
            f"'{m}': {fn}(CASE WHEN {mid} THEN {m} END)" if mid_only else f"'{m}': {fn}({m})" for m in measures)
        parts.append((name, "{" + fields + "}"))
    d = dict(parts)
    return f"""
SELECT site_id, CAST(t AS DATE) AS date, {d['mean']} AS mean,
  avg(month(t))::DOUBLE AS month, avg(hour(t))::DOUBLE AS hour, avg(dayofyear(t))::DOUBLE AS doy,
  avg(sin(2 * pi() * dayofyear(t) / 365.0)) AS sin_doy, avg(cos(2 * pi() * dayofyear(t) / 365.0)) AS cos_doy,
  {d['max']} AS max, {d['min']} AS min, {d['mean_mid']} AS mean_mid, {d['max_mid']} AS max_mid,
  {d['min_mid']} AS min_mid, count(CASE WHEN {mid} THEN 1 END) AS n_mid
FROM ({rows_sql}) r GROUP BY 1, 2
"""


DAY_AHEAD_ROWS_SQL = f"""
SELECT site_id, time + to_minutes(forecasttimeoffset) AS t,
  {', '.join(f"{_nn(m)} AS {MEASURE_RENAMES.get(m, m)}" for m in RAW_MEASURES)}
FROM solar_forecasts
WHERE forecasttimeoffset BETWEEN 10 AND 965
  AND CAST(time AS TIME) >= TIME '06:45:00' AND CAST(time AS TIME) < TIME '06:50:00'
"""
_UTC_MID = "(hour(t) <= 1 OR hour(t) >= 11)"
_FEATURES = "site_id, date, mean, month, hour, doy, sin_doy, cos_doy, max, min, mean_mid, max_mid, min_mid"
DAILY_STATISTICS_SQL = _daily_sql(DAY_AHEAD_ROWS_SQL, MEASURES, _UTC_MID)
DAILY_WEATHER_FEATURES_SQL = f"SELECT {_FEATURES} FROM ({DAILY_STATISTICS_SQL}) s"


def _flat_sql(stat: str) -> str:
    return ", ".join(f"{stat}.{m} AS {m}_{stat}" for m in MEASURES)


WEATHER_SQL = {
    "daily_weather_features": DAILY_WEATHER_FEATURES_SQL,
    "merge_daily_tables": DAILY_WEATHER_FEATURES_SQL,
    "daily_mean": f"SELECT site_id, date, {_flat_sql('mean')}, month, hour, doy, sin_doy, cos_doy FROM ({DAILY_STATISTICS_SQL}) s",
    "daily_extremes": f"SELECT site_id, date, {_flat_sql('max')}, {_flat_sql('min')} FROM ({DAILY_STATISTICS_SQL}) s",
    "daily_window_stats": f"""
SELECT site_id, date, {_flat_sql('mean_mid')}, {_flat_sql('max_mid')}, {_flat_sql('min_mid')}
FROM ({DAILY_STATISTICS_SQL}) s WHERE n_mid > 0""",
    "daily_weather_features_raw": f"""SELECT {_FEATURES} FROM ({_daily_sql(f'''
SELECT site_id, time AS t, {', '.join(f"{_nn(m)} AS {m}" for m in RAW_MEASURES)} FROM solar_forecasts''',
        RAW_MEASURES, _UTC_MID)}) s""",
    "daily_weather_features_local": f"""SELECT {_FEATURES} FROM ({_daily_sql(f'''
SELECT r.site_id, timezone(s.tz, timezone('UTC', r.t)) AS t, {', '.join(MEASURES)}
FROM ({DAY_AHEAD_ROWS_SQL}) r JOIN sites s ON r.site_id = s.site_id''', MEASURES, "hour(t) BETWEEN 11 AND 13")}) s""",
}
WEATHER_SQL.update(FORECAST_SQL)
