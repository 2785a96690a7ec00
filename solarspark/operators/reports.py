"""Fleet reports built on the same cleaned readings and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarspark.functions import timefns as tf
from solarspark.operators.dimensions import site_dimension
from solarspark.operators.readings import bucket_start, complete_totals

BUCKET_MINUTES = 5
BUCKETS_PER_DAY = 24 * 60 // BUCKET_MINUTES


def site_daily_energy(current: DataFrame, sites: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Energy per site and local day from complete readings.

    Each reading's total output (kW) is averaged per ``minutes``-long UTC bucket; a bucket's mean
    times the hours it stands for is its energy, and a day's energy is the sum over its buckets.
    ``coverage`` is the share of the day's buckets that hold a reading, and ``capacity_factor``
    the energy over what the installed capacity gives all day. A day on which clocks change has 23 or 25 hours.  Two aggregates, each with a
    map-side combine, on keys that always include the day, so a hot site spreads by day and
    bucket.
    """
    t = complete_totals(current)
    buckets = (t.groupBy("site_id", "date", bucket_start("time", minutes).alias("bucket"))
               .agg(F.avg("pv_all").alias("kw")))
    days = buckets.groupBy("site_id", "date").agg(F.sum("kw").alias("kw"), F.count(F.lit(1)).alias("n_buckets"))
    cap = site_dimension(sites, ("capacity_kw", "interval_min", "tz"))
    midnights = [F.convert_timezone("tz", F.lit("UTC"), F.date_add("date", n).cast("timestamp_ntz")) for n in (0, 1)]
    hours = F.coalesce(tf.seconds_between(*midnights) / 3600, F.lit(24.0))
    # A reading of a slower site stands for its whole interval, not for one bucket.
    step = F.greatest(F.lit(minutes), F.coalesce("interval_min", F.lit(minutes)))
    return (days.join(cap, "site_id", "left").withColumn("energy_kwh", F.col("kw") * step / 60.0)
            .select("site_id", "date", "energy_kwh", "n_buckets",
                    (F.col("n_buckets") * step / (hours * 60)).alias("coverage"),
                    F.when(F.col("capacity_kw") > 0, F.col("energy_kwh") / (F.col("capacity_kw") * hours))
                    .alias("capacity_factor")))


def label_coverage(current: DataFrame, labels: DataFrame, weather: DataFrame, training: DataFrame) -> DataFrame:
    """Per site: current readings, labelled days, weather days and joined training days.

    Explains why a site contributes few or no rows to the model.  Each input is reduced to one
    row per site before the sites are outer-joined, so only per-site counts move.
    """
    counts = [
        current.groupBy("site_id").agg(F.count(F.lit(1)).alias("n_readings")),
        labels.groupBy("site_id").agg(F.count(F.lit(1)).alias("n_label_days"),
                                      F.count(F.when(F.col("pv_labeled") == "1", 1)).alias("n_high_days")),
        weather.groupBy("site_id").agg(F.count(F.lit(1)).alias("n_weather_days")),
        training.groupBy("site_id").agg(F.count(F.lit(1)).alias("n_training_days")),
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.join(c, "site_id", "full_outer")
    cols = ["n_readings", "n_label_days", "n_high_days", "n_weather_days", "n_training_days"]
    return out.select("site_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def _sqls():
    from solarspark.operators.labels import LABEL_BY_PEAK_FRACTION_SQL
    from solarspark.operators.readings import CURRENT_READINGS_SQL, PREPARED_SQL
    from solarspark.operators.training import TRAINING_SQL
    from solarspark.operators.weather import DAILY_WEATHER_FEATURES_SQL
    hours = "coalesce((epoch(timezone(s.tz, CAST(d.date + 1 AS TIMESTAMP))) - epoch(timezone(s.tz, CAST(d.date AS TIMESTAMP)))) / 3600, 24)"
    energy = f"""
SELECT d.site_id, d.date, d.kw * greatest(5, coalesce(s.interval_min, 5)) / 60.0 AS energy_kwh, d.n_buckets,
  d.n_buckets * greatest(5, coalesce(s.interval_min, 5)) / (60.0 * {hours}) AS coverage,
  CASE WHEN s.capacity_kw > 0 THEN d.kw * greatest(5, coalesce(s.interval_min, 5)) / 60.0 / (s.capacity_kw * {hours}) END AS capacity_factor
FROM (SELECT site_id, date, sum(kw) AS kw, count(*) AS n_buckets
      FROM (SELECT site_id, date, time_bucket(INTERVAL 5 MINUTE, time) AS bucket, avg(pv_all) AS kw
            FROM ({PREPARED_SQL}) p GROUP BY 1, 2, 3) b GROUP BY 1, 2) d
LEFT JOIN sites s ON d.site_id = s.site_id
"""
    coverage = f"""
WITH r AS (SELECT site_id, count(*) AS n FROM ({CURRENT_READINGS_SQL}) c GROUP BY 1),
     l AS (SELECT site_id, count(*) AS n, count(CASE WHEN pv_labeled = '1' THEN 1 END) AS h
           FROM ({LABEL_BY_PEAK_FRACTION_SQL}) x GROUP BY 1),
     w AS (SELECT site_id, count(*) AS n FROM ({DAILY_WEATHER_FEATURES_SQL}) x GROUP BY 1),
     t AS (SELECT site_id, count(*) AS n FROM ({TRAINING_SQL['build_training_table']}) x GROUP BY 1),
     s AS (SELECT site_id FROM r UNION SELECT site_id FROM l UNION SELECT site_id FROM w UNION SELECT site_id FROM t)
SELECT s.site_id, coalesce(r.n, 0) AS n_readings, coalesce(l.n, 0) AS n_label_days, coalesce(l.h, 0) AS n_high_days,
       coalesce(w.n, 0) AS n_weather_days, coalesce(t.n, 0) AS n_training_days
FROM s LEFT JOIN r USING (site_id) LEFT JOIN l USING (site_id) LEFT JOIN w USING (site_id) LEFT JOIN t USING (site_id)
"""
    return {"site_daily_energy": energy, "label_coverage": coverage}


REPORT_SQL = _sqls()
