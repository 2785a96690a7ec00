"""Daily PV statistics and the two ways of labelling a site-day high or low.

Peak-fraction labels compare a day's midday mean output with a fraction of the site's peak
reading.  Temperature labels attach observed winter temperatures to a site's first days by
position and compare each with their mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solarspark.functions import timefns as tf
from solarspark.functions.labels import threshold_label
from solarspark.operators.readings import DATE_RANGE, MIDDAY_HOURS, VALUE_COLUMNS, complete_totals, filter_date_range

PEAK_FRACTION = 0.3
FIRST_DAYS = 92
# Winter months whose temperature lists are attached by position, in concatenation order.
WINTER_MONTHS = ((2022, 6, "june"), (2022, 7, "july"), (2022, 8, "august"))


def daily_pv(current: DataFrame, date_range: tuple[str, str] | None = DATE_RANGE,
             midday_hours: tuple[int, int] = MIDDAY_HOURS) -> DataFrame:
    """Per (site_id, local date): peak total, midday mean total and midday row count.

    One partial-then-final aggregate; rows never move before the map-side combine.
    """
    rows = current if date_range is None else filter_date_range(current, *date_range)
    t = complete_totals(rows)
    midday = tf.hour_in_range(F.col("hour"), *midday_hours)
    return t.groupBy("site_id", "date").agg(
        F.max("pv_all").alias("pv_all"),
        F.avg(F.when(midday, F.col("pv_all"))).alias("mean_mid_day"),
        F.count(F.when(midday, F.lit(1))).alias("n_midday"))


def midday_mean_pv(current: DataFrame, date_range: tuple[str, str] | None = None,
                   midday_hours: tuple[int, int] = MIDDAY_HOURS) -> DataFrame:
    """Mean total over local midday hours per site and local day; days without such rows drop."""
    return (daily_pv(current, date_range, midday_hours).where(F.col("n_midday") > 0)
            .select("site_id", "date", "mean_mid_day"))


def daily_peak_pv(current: DataFrame, date_range: tuple[str, str] | None = None) -> DataFrame:
    """Largest total per site and local day, every hour, spikes included."""
    return daily_pv(current, date_range).select("site_id", "date", "pv_all")


def site_peak_threshold(current: DataFrame, date_range: tuple[str, str] = DATE_RANGE,
                        fraction: float = PEAK_FRACTION) -> DataFrame:
    """Each site's largest single total in the range, and ``fraction`` of it."""
    return (daily_pv(current, date_range).groupBy("site_id").agg(F.max("pv_all").alias("peak"))
            .withColumn("threshold", F.col("peak") * F.lit(fraction)))


def label_by_peak_fraction(current: DataFrame, date_range: tuple[str, str] = DATE_RANGE,
                           midday_hours: tuple[int, int] = MIDDAY_HOURS,
                           fraction: float = PEAK_FRACTION) -> DataFrame:
    """'1' for a day whose midday mean reaches ``fraction`` of the site peak, else '0'.

    The peak is taken over every day in range, including days without midday rows, before those
    days are dropped.  The site window runs over daily rows only, at most one per day.
    """
    days = daily_pv(current, date_range, midday_hours)
    site = Window.partitionBy("site_id")
    return (days.withColumn("threshold", F.max("pv_all").over(site) * F.lit(fraction))
            .where(F.col("n_midday") > 0)
            .select("site_id", "date", "mean_mid_day",
                    threshold_label("mean_mid_day", "threshold").alias("pv_labeled")))


def distinct_days(labels: DataFrame) -> DataFrame:
    return labels.select("site_id", "date").distinct()


def issue_window(days: DataFrame, anchor_hour: int = 7, start_before_min: int = 15,
                 end_before_min: int = 10) -> DataFrame:
    """Anchor at ``anchor_hour`` UTC of each day, and the half-open issue window before it."""
    anchor = F.timestamp_add("HOUR", F.lit(anchor_hour), F.col("date").cast("timestamp_ntz"))
    return days.select("site_id", "date", anchor.alias("anchor"),
                       tf.add_minutes(anchor, F.lit(-start_before_min)).alias("window_start"),
                       tf.add_minutes(anchor, F.lit(-end_before_min)).alias("window_end"))


def first_n_days(current: DataFrame, n: int = FIRST_DAYS, date_range: tuple[str, str] = DATE_RANGE) -> DataFrame:
    """Each site's first ``n`` local days in range, numbered in date order, with the day's peak."""
    order = Window.partitionBy("site_id").orderBy("date")
    return (daily_pv(current, date_range).withColumn("day_no", F.row_number().over(order))
            .where(F.col("day_no") <= n).select("site_id", "date", "day_no", "pv_all"))


def _winter_lists(monthly_temps: DataFrame, months=WINTER_MONTHS) -> DataFrame:
    """One row per site with any winter month: the lists (NULL when absent) and L, the longest."""
    cond = F.lit(False)
    for year, month, _ in months:
        cond = cond | ((F.col("year") == year) & (F.col("month_no") == month))
    rows = monthly_temps.where(cond)
    lists = rows.groupBy("site_id").agg(*[
        F.first(F.when((F.col("year") == y) & (F.col("month_no") == m), F.col("temps")), ignorenulls=True).alias(name)
        for y, m, name in months])
    longest = F.greatest(*[F.coalesce(F.size(name), F.lit(0)) for _, _, name in months])
    return lists.withColumn("n_pos", longest)


def _padded(name: str, pos) -> F.Column:
    return F.coalesce(F.get(F.col(name), pos), F.lit(0.0))


def align_monthly_series(monthly_temps: DataFrame, months=WINTER_MONTHS) -> DataFrame:
    """Winter lists side by side per position; short lists and NULL elements give 0."""
    lists = _winter_lists(monthly_temps, months).where(F.col("n_pos") > 0)
    pos = F.explode(F.sequence(F.lit(0), F.col("n_pos") - 1)).alias("pos")
    return (lists.select("site_id", *[name for _, _, name in months], pos)
            .select("site_id", F.col("pos").cast("int").alias("pos"),
                    *[_padded(name, F.col("pos")).alias(name) for _, _, name in months]))


def melt_monthly_series(monthly_temps: DataFrame, months=WINTER_MONTHS) -> DataFrame:
    """The aligned lists as one sequence: every position of the first month, then the next."""
    lists = _winter_lists(monthly_temps, months).where(F.col("n_pos") > 0)
    seq = F.explode(F.sequence(F.lit(0), F.col("n_pos") * len(months) - 1)).alias("seq")
    idx = (F.col("seq") / F.col("n_pos")).cast("int")
    pos = (F.col("seq") % F.col("n_pos")).cast("int")
    value = F.lit(None).cast("double")
    month_no = F.lit(None).cast("int")
    for i, (_, m, name) in enumerate(months):
        value = F.when(idx == i, _padded(name, pos)).otherwise(value)
        month_no = F.when(idx == i, F.lit(m)).otherwise(month_no)
    return (lists.select("site_id", "n_pos", *[name for _, _, name in months], seq)
            .select("site_id", F.col("seq").cast("int").alias("seq"), month_no.alias("month_no"),
                    pos.alias("pos"), value.alias("value")))


def winter_sequence(monthly_temps: DataFrame, months=WINTER_MONTHS) -> DataFrame:
    """Per site, the padded winter lists concatenated into one array."""
    lists = _winter_lists(monthly_temps, months)
    def pad(name):
        return F.transform(F.sequence(F.lit(0), F.col("n_pos") - 1), lambda p: _padded(name, p))

    padded = [pad(name) for _, _, name in months]
    seq = F.when(F.col("n_pos") > 0, F.concat(*padded)).otherwise(F.array().cast("array<double>"))
    return lists.select("site_id", seq.alias("winter"))


def attach_by_position(current: DataFrame, monthly_temps: DataFrame, n: int = FIRST_DAYS,
                       date_range: tuple[str, str] = DATE_RANGE) -> DataFrame:
    """The k-th winter value on each site's k-th day; NULL past the sequence's end."""
    days = first_n_days(current, n, date_range)
    winter = winter_sequence(monthly_temps)
    return (days.join(winter, "site_id", "left")
            .select("site_id", "date", "pv_all", F.col("day_no").cast("int").alias("k"),
                    F.get(F.col("winter"), F.col("day_no") - 1).alias("winter_weather")))


def mean_temperature(attached: DataFrame) -> DataFrame:
    return attached.groupBy("site_id").agg(F.avg("winter_weather").alias("threshold"))


def label_by_temperature(current: DataFrame, monthly_temps: DataFrame, n: int = FIRST_DAYS,
                         date_range: tuple[str, str] = DATE_RANGE) -> DataFrame:
    """'1' when a day's attached winter temperature reaches the site mean of them, else '0'."""
    attached = attach_by_position(current, monthly_temps, n, date_range)
    site = Window.partitionBy("site_id")
    return attached.select(
        "site_id", "date", "pv_all", "winter_weather",
        threshold_label("winter_weather", F.avg("winter_weather").over(site)).alias("pv_labeled"))


def season_number(date: str) -> F.Column:
    """Numbers the seasons that begin in March, June, September and December; a summer spans the new year."""
    return F.floor((F.year(date) * 12 + F.month(date)) / 3)


def dated_temperatures(monthly_temps: DataFrame) -> DataFrame:
    """One row per site and date with an observed temperature: element n of a month's list belongs to its n-th day."""
    first = F.make_date("year", "month_no", F.lit(1))
    days = monthly_temps.select("site_id", "month_no", first.alias("first"), F.posexplode("temps").alias("pos", "temperature"))
    dated = days.select("site_id", "month_no", F.date_add("first", F.col("pos")).alias("date"), tf.nan_to_null("temperature").alias("temperature"))
    # A list longer than its month has no days for the rest.
    return dated.where((F.month("date") == F.col("month_no")) & F.col("temperature").isNotNull()).drop("month_no")


def label_by_dated_temperature(current: DataFrame, monthly_temps: DataFrame, date_range: tuple[str, str] = DATE_RANGE) -> DataFrame:
    """'1' when the temperature observed on a day reaches the site's mean for the season, else '0'.

    All days with complete readings are labelled. A day without a temperature gets '0' and takes no part in
    its season's mean; it shifts no other day's temperature.
    """
    temps = dated_temperatures(monthly_temps).dropDuplicates(["site_id", "date"])
    days = daily_pv(current, date_range).select("site_id", "date", "pv_all").join(temps, ["site_id", "date"], "left")
    season = Window.partitionBy("site_id", season_number("date"))
    return (days.withColumn("season_mean", F.avg("temperature").over(season))
            .withColumn("pv_labeled", threshold_label("temperature", "season_mean")))


def label_revisions(readings: DataFrame, date_range: tuple[str, str] = DATE_RANGE, fraction: float = PEAK_FRACTION,
                    run_hour: int = 7) -> DataFrame:
    """Each day's label from the rows received before the nightly run on the next day, and from all rows.

    The first run knows only the revisions and the site peak of its time. A revision counts from the run after it came in
    to the last one before it was replaced, so each run's peak is the running maximum of standing revisions or that of
    the few replaced later; no run is computed on its own.
    """
    def run_after(ts: str) -> F.Column:
        """The first run that knows what was received at ``ts``, as the day that it labels."""
        shifted = F.timestamp_add("HOUR", F.lit(-run_hour), F.col(ts))
        return shifted.cast("date")  # received before run_hour on day d + 1: known to the run for day d

    order = [F.col("received_at").desc(), *[tf.nan_to_null(c).desc_nulls_last() for c in VALUE_COLUMNS]]
    newer = F.lag("received_at").over(Window.partitionBy("site_id", "time").orderBy(*order))
    rows = complete_totals(filter_date_range(readings.withColumn("newer", newer), *date_range)).select(
        "site_id", "date", "hour", "pv_all", run_after("received_at").alias("known"), run_after("newer").alias("replaced"))
    rows = rows.where("replaced IS NULL OR known < replaced")  # else no run saw it

    midday = tf.hour_in_range(F.col("hour"), *MIDDAY_HOURS)

    def means(then: F.Column, name: str) -> DataFrame:
        return rows.where(then & midday).groupBy("site_id", "date").agg(F.avg("pv_all").alias(name))

    standing = F.col("replaced").isNull()
    seen = (F.col("known") <= F.col("date")) & (standing | (F.col("replaced") > F.col("date")))
    days = means(seen, "first_mean").join(means(standing, "final_mean"), ["site_id", "date"], "full")

    # Peaks by run: those that stand are known from one run on, replaced ones for a few runs.
    lasting = rows.where(standing).groupBy("site_id", F.col("known").alias("date")).agg(F.max("pv_all").alias("lasting"))
    runs = F.explode(F.sequence("known", F.date_sub("replaced", 1)))
    passing = rows.where(~standing).select("site_id", runs.alias("date"), "pv_all").groupBy("site_id", "date").agg(F.max("pv_all").alias("passing"))
    site = Window.partitionBy("site_id")
    peaks = (days.join(lasting, ["site_id", "date"], "full").join(passing, ["site_id", "date"], "left")
             .withColumn("peak", F.max("lasting").over(site))
             .withColumn("first_peak", F.greatest(F.max("lasting").over(site.orderBy("date")), "passing")))
    labelled = peaks.where("first_mean IS NOT NULL OR final_mean IS NOT NULL")

    def label(mean: str, peak: str) -> F.Column:
        return F.when(F.col(mean).isNotNull(), threshold_label(mean, F.col(peak) * F.lit(fraction)))

    return (labelled.select("site_id", "date", "first_mean", label("first_mean", "first_peak").alias("first_label"), "final_mean",
                            label("final_mean", "peak").alias("final_label"))
            .withColumn("changed", ~F.coalesce(F.col("first_label") == F.col("final_label"), F.lit(False))))


# DuckDB statements of the same results, for tests.
def _daily_pv_sql(prepared_sql: str, in_range: bool) -> str:
    where = "WHERE date >= DATE '2022-06-01' AND date < DATE '2023-08-30'" if in_range else ""
    return f"""
SELECT site_id, date, max(pv_all) AS pv_all,
       avg(CASE WHEN hour BETWEEN 11 AND 16 THEN pv_all END) AS mean_mid_day,
       count(CASE WHEN hour BETWEEN 11 AND 16 THEN 1 END) AS n_midday
FROM ({prepared_sql}) p {where} GROUP BY site_id, date
"""


def _sqls():
    from solarspark.operators.readings import PREPARED_SQL
    in_range = _daily_pv_sql(PREPARED_SQL, True)
    every_day = _daily_pv_sql(PREPARED_SQL, False)
    labels = f"""
SELECT site_id, date, mean_mid_day,
       CASE WHEN mean_mid_day >= 0.3 * max(pv_all) OVER (PARTITION BY site_id) THEN '1' ELSE '0' END AS pv_labeled
FROM ({in_range}) d QUALIFY n_midday > 0
"""
    first_days = f"""
SELECT site_id, date, CAST(row_number() OVER (PARTITION BY site_id ORDER BY date) AS INTEGER) AS day_no, pv_all
FROM ({in_range}) d QUALIFY day_no <= 92
"""
    lists = """
SELECT site_id,
  coalesce(max(CASE WHEN year = 2022 AND month_no = 6 THEN temps END), []::DOUBLE[]) AS june,
  coalesce(max(CASE WHEN year = 2022 AND month_no = 7 THEN temps END), []::DOUBLE[]) AS july,
  coalesce(max(CASE WHEN year = 2022 AND month_no = 8 THEN temps END), []::DOUBLE[]) AS august
FROM monthly_temps WHERE year = 2022 AND month_no IN (6, 7, 8) GROUP BY site_id
"""
    aligned = f"""
SELECT site_id, CAST(pos AS INTEGER) AS pos,
  coalesce(june[pos + 1], 0.0) AS june, coalesce(july[pos + 1], 0.0) AS july,
  coalesce(august[pos + 1], 0.0) AS august
FROM (SELECT *, greatest(len(june), len(july), len(august)) AS n_pos FROM ({lists}) l) x,
     range(0, n_pos) AS r(pos)
"""
    melted = f"""
SELECT site_id, CAST(row_number() OVER (PARTITION BY site_id ORDER BY month_no, pos) - 1 AS INTEGER) AS seq,
       month_no, pos, value
FROM (SELECT site_id, 6 AS month_no, pos, june AS value FROM ({aligned}) a
      UNION ALL SELECT site_id, 7, pos, july FROM ({aligned}) a
      UNION ALL SELECT site_id, 8, pos, august FROM ({aligned}) a) u
"""
    attached = f"""
SELECT d.site_id, d.date, d.pv_all, d.day_no AS k, m.value AS winter_weather
FROM ({first_days}) d LEFT JOIN ({melted}) m ON d.site_id = m.site_id AND m.seq = d.day_no - 1
"""
    return {
        "midday_mean_pv": f"SELECT site_id, date, mean_mid_day FROM ({every_day}) d WHERE n_midday > 0",
        "daily_peak_pv": f"SELECT site_id, date, pv_all FROM ({every_day}) d",
        "site_peak_threshold": f"SELECT site_id, max(pv_all) AS peak, 0.3 * max(pv_all) AS threshold FROM ({in_range}) d GROUP BY site_id",
        "label_by_peak_fraction": labels,
        "distinct_days": f"SELECT DISTINCT site_id, date FROM ({labels}) l",
        "issue_window": f"""
SELECT site_id, date, CAST(date AS TIMESTAMP) + INTERVAL 7 HOUR AS anchor,
       CAST(date AS TIMESTAMP) + INTERVAL 7 HOUR - INTERVAL 15 MINUTE AS window_start,
       CAST(date AS TIMESTAMP) + INTERVAL 7 HOUR - INTERVAL 10 MINUTE AS window_end FROM ({labels}) l""",
        "first_n_days": first_days,
        "align_monthly_series": aligned,
        "melt_monthly_series": melted,
        "attach_by_position": f"SELECT site_id, date, k, winter_weather FROM ({attached}) a",
        "mean_temperature": f"SELECT site_id, avg(winter_weather) AS threshold FROM ({attached}) a GROUP BY site_id",
        "label_by_temperature": f"""
SELECT site_id, date, pv_all, winter_weather,
  CASE WHEN winter_weather >= avg(winter_weather) OVER (PARTITION BY site_id) THEN '1' ELSE '0' END AS pv_labeled
FROM ({attached}) a""",
    }


LABEL_SQL = _sqls()
LABEL_BY_PEAK_FRACTION_SQL = LABEL_SQL["label_by_peak_fraction"]
LABEL_BY_TEMPERATURE_SQL = LABEL_SQL["label_by_temperature"]
