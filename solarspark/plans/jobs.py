"""One job per query, each a function of (spark, tables folder) returning a DataFrame.

Jobs whose purpose is a stored result (current readings, training table, backfilled forecasts,
daily features, CSV extracts) write it under the shared folder (``spark.checkpoint.dir``) and
return the stored rows read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarspark.operators import evaluation, forecasts as fc, labels, models, readings as rd, reports, training, weather
from solarspark.plans import classify
from solarspark.plans.storage import replace_partitions, write_keyed, write_small, write_sorted
from solarspark.session import job_dir
from solarspark.sources import csv as csvio
from solarspark.sources import scans, tables

# Default extract and scan parameters.
EXTRACT_RANGE = ("2022-02-12T00:00:00Z", "2022-12-12T00:00:00Z")
SCAN_SITE = 1000000000
SCAN_START = "2022-02-12T00:00:00Z"
SCAN_NOW = "2023-01-01T00:00:00Z"
FORECAST_SCAN_WINDOW = ("2022-12-01T00:00:00Z", "2023-03-01T00:00:00Z")


def _sqls() -> dict[str, str]:
    """DuckDB statements for the composite jobs, over the raw tables as views."""
    from solarspark.operators.evaluation import top_correlated_features_sql
    from solarspark.operators.forecasts import MEASURE_RENAMES, RAW_MEASURES, backfill_forecasts_sql
    from solarspark.operators.labels import LABEL_SQL
    from solarspark.operators.readings import CURRENT_READINGS_SQL
    from solarspark.operators.training import TRAINING_SQL, feature_names
    from solarspark.operators.weather import _FEATURES, _UTC_MID, _daily_sql

    backfill = backfill_forecasts_sql(LABEL_SQL["distinct_days"])
    measures = [MEASURE_RENAMES.get(m, m) for m in RAW_MEASURES]
    daily = _daily_sql(f"SELECT site_id, time AS t, {', '.join(measures)} FROM ({backfill}) b", measures, _UTC_MID)
    nn = {c: f"avg(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) AS {c}" for c in rd.VALUE_COLUMNS}
    extract = f"""
SELECT b.site_id, b.time, timezone(s.tz, timezone('UTC', b.time)) AS local_time, s.tz, s.lat, s.lon,
       b.pv_1, b.pv_2, b.pv_3_nc, b.load_kw, b.n_rows
FROM (SELECT site_id, time_bucket(INTERVAL 5 MINUTE, time) AS time, {', '.join(nn.values())}, count(*) AS n_rows
      FROM ({CURRENT_READINGS_SQL}) c
      WHERE time >= TIMESTAMP '2022-02-12 00:00:00' AND time < TIMESTAMP '2022-12-12 00:00:00' GROUP BY 1, 2) b
LEFT JOIN sites s ON b.site_id = s.site_id"""
    return {
        "backfill_forecasts": backfill,
        "daily_forecast_features": f"SELECT {_FEATURES} FROM ({daily}) d",
        "extract_site_readings": extract,
        "scan_readings": f"""
SELECT * FROM ({CURRENT_READINGS_SQL}) c WHERE site_id = 1000000000
  AND time >= TIMESTAMP '2022-02-12 00:00:00' AND time < TIMESTAMP '2023-01-01 00:00:00'""",
        "top_correlated_features": top_correlated_features_sql(
            TRAINING_SQL["_flat_table"], feature_names() + ["labeled_target"], "labeled_target"),
    }


JOB_SQL = _sqls()


def _current(spark: SparkSession, base: str) -> DataFrame:
    return rd.current_readings(tables.readings(spark, base))


# Readings -------------------------------------------------------------------------------------

def current_readings(spark: SparkSession, base: str) -> DataFrame:
    """Current revision per (site_id, time), stored as a table sorted by that key.

    The raw rows are dealt out by key ranges once; revisions then meet, and are sorted, where they lie.
    """
    rows = rd.current_readings(tables.readings(spark, base).repartitionByRange(*rd.KEYS))
    return write_sorted(rows, f"{job_dir(spark, 'current_readings', base)}/table", rd.KEYS)


def select_pv_channels(spark: SparkSession, base: str) -> DataFrame:
    return rd.select_pv_channels(tables.readings(spark, base))


def drop_incomplete_readings(spark: SparkSession, base: str) -> DataFrame:
    return rd.drop_incomplete_readings(tables.readings(spark, base))


def fill_missing(spark: SparkSession, base: str) -> DataFrame:
    return rd.fill_missing(rd.drop_incomplete_readings(tables.readings(spark, base)))


def total_pv(spark: SparkSession, base: str) -> DataFrame:
    return rd.total_pv(rd.drop_incomplete_readings(_current(spark, base))).select("site_id", "time", "pv_all")


def prepare_readings(spark: SparkSession, base: str) -> DataFrame:
    return rd.prepare_readings(_current(spark, base), tables.sites(spark, base))


def filter_date_range(spark: SparkSession, base: str) -> DataFrame:
    return rd.filter_date_range(_current(spark, base))


def filter_midday(spark: SparkSession, base: str) -> DataFrame:
    return rd.filter_midday(_current(spark, base))


def calendar_parts(spark: SparkSession, base: str) -> DataFrame:
    return rd.calendar_parts(_current(spark, base))


def day_of_week(spark: SparkSession, base: str) -> DataFrame:
    return rd.day_of_week(_current(spark, base))


def parse_timestamps(spark: SparkSession, base: str) -> DataFrame:
    return rd.parse_timestamps(tables.readings(spark, base))


def flag_daytime(spark: SparkSession, base: str) -> DataFrame:
    return rd.flag_daytime(_current(spark, base), tables.sites(spark, base))


def attach_site_config(spark: SparkSession, base: str) -> DataFrame:
    return rd.attach_site_config(_current(spark, base), tables.sites(spark, base))


def resample_readings(spark: SparkSession, base: str) -> DataFrame:
    return rd.resample_readings(_current(spark, base))


def threshold_label(spark: SparkSession, base: str) -> DataFrame:
    """High or low readings by their site's peak; the totals are stored, as the peaks need all of them first."""
    totals = rd.complete_totals(_current(spark, base)).select("site_id", "time", "pv_all")
    return rd.threshold_label_readings(write_small(totals, f"{job_dir(spark, 'threshold_label', base)}/totals"))


def scan_readings(spark: SparkSession, base: str) -> DataFrame:
    return scans.scan_readings(_current(spark, base), SCAN_SITE, scans.utc_text(SCAN_START),
                               now=scans.utc_text(SCAN_NOW))


def write_csv(spark: SparkSession, base: str) -> DataFrame:
    """Current readings saved as a headed CSV folder, returned as read back from it."""
    path = f"{job_dir(spark, 'write_csv', base)}/readings_csv"
    csvio.write_csv(_current(spark, base), path)
    return csvio.read_readings_csv(spark, path, index_column=False)


def extract(current: DataFrame, sites: DataFrame, start: str) -> DataFrame:
    """Readings from ``start`` on at 5-minute buckets, with local time, site zone and position."""
    buckets = rd.resample_readings(current.where(F.col("time") >= F.lit(start).cast("timestamp_ntz")))
    return (buckets.join(rd.site_dimension(sites, ("tz", "lat", "lon")), "site_id", "left")
            .select("site_id", "time", rd.tf.to_local("time", "tz").alias("local_time"), "tz", "lat", "lon",
                    *rd.VALUE_COLUMNS, "n_rows"))


def extract_site_readings(spark: SparkSession, base: str) -> DataFrame:
    """Every site's current readings in the range at 5-minute buckets with site zone and position,
    saved as a headed CSV folder and returned as read back from it."""
    lo, hi = (scans.utc_text(x) for x in EXTRACT_RANGE)
    out = extract(_current(spark, base).where(F.col("time") < F.lit(hi).cast("timestamp_ntz")), tables.sites(spark, base), lo)
    path = f"{job_dir(spark, 'extract_site_readings', base)}/extract_csv"
    csvio.write_csv(out, path)
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("site_id", T.LongType()), T.StructField("time", T.TimestampNTZType()),
                           T.StructField("local_time", T.TimestampNTZType()), T.StructField("tz", T.StringType()),
                           T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType()),
                           *[T.StructField(c, T.DoubleType()) for c in rd.VALUE_COLUMNS],
                           T.StructField("n_rows", T.LongType())])
    return csvio.read_typed_csv(spark, path, schema)


# Labels ---------------------------------------------------------------------------------------

def midday_mean_pv(spark: SparkSession, base: str) -> DataFrame:
    return labels.midday_mean_pv(_current(spark, base))


def daily_peak_pv(spark: SparkSession, base: str) -> DataFrame:
    return labels.daily_peak_pv(_current(spark, base))


def site_peak_threshold(spark: SparkSession, base: str) -> DataFrame:
    return labels.site_peak_threshold(_current(spark, base))


def label_by_peak_fraction(spark: SparkSession, base: str) -> DataFrame:
    return labels.label_by_peak_fraction(_current(spark, base))


def distinct_days(spark: SparkSession, base: str) -> DataFrame:
    return labels.distinct_days(labels.label_by_peak_fraction(_current(spark, base)))


def issue_window(spark: SparkSession, base: str) -> DataFrame:
    return labels.issue_window(labels.label_by_peak_fraction(_current(spark, base)))


def first_n_days(spark: SparkSession, base: str) -> DataFrame:
    return labels.first_n_days(_current(spark, base))


def align_monthly_series(spark: SparkSession, base: str) -> DataFrame:
    return labels.align_monthly_series(tables.monthly_temps(spark, base))


def melt_monthly_series(spark: SparkSession, base: str) -> DataFrame:
    return labels.melt_monthly_series(tables.monthly_temps(spark, base))


def attach_by_position(spark: SparkSession, base: str) -> DataFrame:
    return labels.attach_by_position(_current(spark, base), tables.monthly_temps(spark, base)).select(
        "site_id", "date", "k", "winter_weather")


def mean_temperature(spark: SparkSession, base: str) -> DataFrame:
    return labels.mean_temperature(labels.attach_by_position(_current(spark, base), tables.monthly_temps(spark, base)))


def label_by_temperature(spark: SparkSession, base: str) -> DataFrame:
    return labels.label_by_temperature(_current(spark, base), tables.monthly_temps(spark, base))


# Forecasts ------------------------------------------------------------------------------------

def forecast_valid_time(spark: SparkSession, base: str) -> DataFrame:
    return fc.forecast_valid_time(tables.forecasts(spark, base))


def filter_horizon(spark: SparkSession, base: str) -> DataFrame:
    return fc.filter_horizon(tables.forecasts(spark, base), 16)


def filter_wrapping_hours(spark: SparkSession, base: str) -> DataFrame:
    return fc.filter_wrapping_hours(tables.forecasts(spark, base))


def conform_columns(spark: SparkSession, base: str) -> DataFrame:
    return fc.conform_columns(tables.forecasts(spark, base))


def cyclic_day_of_year(spark: SparkSession, base: str) -> DataFrame:
    return fc.cyclic_day_of_year(tables.forecasts(spark, base))


def cyclic_time_of_day(spark: SparkSession, base: str) -> DataFrame:
    return fc.cyclic_time_of_day(tables.forecasts(spark, base))


def flag_holidays(spark: SparkSession, base: str) -> DataFrame:
    return fc.flag_holidays(tables.forecasts(spark, base), tables.sites(spark, base), tables.holidays(spark, base))


def format_forecasts(spark: SparkSession, base: str) -> DataFrame:
    return fc.format_forecasts(tables.forecasts(spark, base), tables.sites(spark, base), tables.holidays(spark, base))


def fetch_forecasts(spark: SparkSession, base: str) -> DataFrame:
    return fc.fetch_forecasts(tables.forecasts(spark, base), tables.sites(spark, base),
                              tables.holidays(spark, base), hours=24)


def scan_forecasts(spark: SparkSession, base: str) -> DataFrame:
    lo, hi = (scans.utc_text(x) for x in FORECAST_SCAN_WINDOW)
    return fc.scan_forecasts(tables.forecasts(spark, base), lo, hi)


def _labelled_days(spark: SparkSession, base: str, job: str) -> DataFrame:
    """The labelled (site_id, date) pairs, stored once so later steps reread a small table."""
    days = labels.distinct_days(labels.label_by_peak_fraction(_current(spark, base)))
    return write_small(days, f"{job_dir(spark, job, base)}/days")


def _backfill(spark: SparkSession, base: str, days: DataFrame) -> DataFrame:
    return fc.backfill_forecasts(days, tables.forecasts(spark, base), tables.sites(spark, base),
                                 tables.holidays(spark, base), hours=16)


def backfill_forecasts(spark: SparkSession, base: str) -> DataFrame:
    """The labelled days' forecast runs stored partitioned by anchor day; a re-run replaces the
    partitions of its days.  Returns the stored rows of this run's days."""
    path = f"{job_dir(spark, 'backfill_forecasts', base)}/table"
    days = _labelled_days(spark, base, "backfill_forecasts")
    rows = _backfill(spark, base, days)
    stored = replace_partitions(rows, path, "date", ("site_id", "time"), days)
    return stored.join(days, ["site_id", "date"], "left_semi").select(*rows.columns)


def daily_forecast_features(spark: SparkSession, base: str) -> DataFrame:
    """Backfilled runs of labelled days aggregated to daily features, stored keyed by site and day."""
    days = _labelled_days(spark, base, "daily_forecast_features")
    rows = _backfill(spark, base, days).select("site_id", F.col("time").alias("t"), *weather.MEASURES)
    feats = weather.daily_statistics(rows).select(*weather.FEATURE_COLUMNS)
    return write_keyed(feats, f"{job_dir(spark, 'daily_forecast_features', base)}/table", ["site_id", "date"])


# Daily weather --------------------------------------------------------------------------------

def daily_weather_features(spark: SparkSession, base: str) -> DataFrame:
    return weather.daily_weather_features(tables.forecasts(spark, base))


def daily_mean(spark: SparkSession, base: str) -> DataFrame:
    return weather.daily_mean(tables.forecasts(spark, base))


def daily_extremes(spark: SparkSession, base: str) -> DataFrame:
    return weather.daily_extremes(tables.forecasts(spark, base))


def daily_window_stats(spark: SparkSession, base: str) -> DataFrame:
    return weather.daily_window_stats(tables.forecasts(spark, base))


def merge_daily_tables(spark: SparkSession, base: str) -> DataFrame:
    """The six daily tables joined; one pass over the forecasts yields the statistics that all of them hold."""
    stats = weather.daily_statistics(weather.day_ahead_rows(tables.forecasts(spark, base)))
    stored = write_small(stats, f"{job_dir(spark, 'merge_daily_tables', base)}/statistics")
    return weather.merge_daily_tables(weather.split_statistics(stored))


def daily_weather_features_raw(spark: SparkSession, base: str) -> DataFrame:
    return weather.daily_weather_features_raw(tables.forecasts(spark, base))


def daily_weather_features_local(spark: SparkSession, base: str) -> DataFrame:
    return weather.daily_weather_features_local(tables.forecasts(spark, base), tables.sites(spark, base))


# Training table and model ---------------------------------------------------------------------

def _labels_weather(spark: SparkSession, base: str):
    return (weather.daily_weather_features(tables.forecasts(spark, base)),
            labels.label_by_peak_fraction(_current(spark, base)))


def join_weather_labels(spark: SparkSession, base: str) -> DataFrame:
    return training.join_weather_labels(*_labels_weather(spark, base))


def _training_table(spark: SparkSession, base: str) -> DataFrame:
    return training.build_training_table(*_labels_weather(spark, base))


def _stored_training(spark: SparkSession, base: str, job: str) -> DataFrame:
    """The training table stored in the job's own folder, so the stored rows one job returns
    lazily are never replaced by another job."""
    return write_keyed(_training_table(spark, base), f"{job_dir(spark, job, base)}/training_table",
                       ["site_id", "date"])


def build_training_table(spark: SparkSession, base: str) -> DataFrame:
    """The training table, stored keyed by site and day."""
    return _stored_training(spark, base, "build_training_table")


def _complete(spark: SparkSession, base: str, job: str) -> tuple[DataFrame, list[str]]:
    names = training.feature_names()
    flat = training.flatten_training(_stored_training(spark, base, job))
    return training.complete_rows(flat, names).select("site_id", "date", "labeled_target", *names), names


def assemble_features(spark: SparkSession, base: str) -> DataFrame:
    names = training.feature_names()
    return training.assemble_features(training.flatten_training(_training_table(spark, base)), names)


def _scaled(spark: SparkSession, base: str, job: str) -> tuple[DataFrame, list[str]]:
    rows, names = _complete(spark, base, job)
    return training.standardize(rows, names), names


def standardize(spark: SparkSession, base: str) -> DataFrame:
    rows, _ = _scaled(spark, base, "standardize")
    return training.nest_features(rows)


def random_split(spark: SparkSession, base: str) -> DataFrame:
    rows, _ = _complete(spark, base, "random_split")
    return training.random_split(rows).select("site_id", "date", "labeled_target", "split")


def chronological_split(spark: SparkSession, base: str) -> DataFrame:
    rows, _ = _complete(spark, base, "chronological_split")
    return training.chronological_split(rows).select("site_id", "date", "labeled_target", "split")


def balanced_class_weights(spark: SparkSession, base: str) -> DataFrame:
    rows, _ = _complete(spark, base, "balanced_class_weights")
    return training.balanced_class_weights(rows).select("site_id", "date", "labeled_target", "weight")


def _fitted(spark: SparkSession, base: str, job: str):
    rows, names = _scaled(spark, base, job)
    return models.fit_logistic(rows, names), rows


def fit_logistic(spark: SparkSession, base: str) -> DataFrame:
    model, _ = _fitted(spark, base, "fit_logistic")
    return models.coefficients_frame(spark, model)


def predict(spark: SparkSession, base: str) -> DataFrame:
    model, rows = _fitted(spark, base, "predict")
    return models.predict(model, rows)


def model_coefficients(spark: SparkSession, base: str) -> DataFrame:
    model, _ = _fitted(spark, base, "model_coefficients")
    return models.model_coefficients(spark, model)


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    model, rows = _fitted(spark, base, "classification_report")
    return evaluation.classification_report(models.predict(model, rows))


def compare_predictions(spark: SparkSession, base: str) -> DataFrame:
    rows, names = _scaled(spark, base, "compare_predictions")
    split = training.chronological_split(rows)
    model = models.fit_logistic(split.where(F.col("split") == "train"), names)
    return evaluation.compare_predictions(models.predict(model, split.where(F.col("split") == "test")))


def fit_elastic_net_cv(spark: SparkSession, base: str) -> DataFrame:
    """Cross-validated elastic-net model on balanced weights; coefficients of the refit."""
    rows, names = _scaled(spark, base, "fit_elastic_net_cv")
    model, _ = models.fit_elastic_net_cv(training.balanced_class_weights(rows), names)
    return models.coefficients_frame(spark, model)


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    flat = training.flatten_training(_stored_training(spark, base, "correlation_matrix"))
    return evaluation.correlation_matrix(flat, training.feature_names() + ["labeled_target"])


def top_correlated_features(spark: SparkSession, base: str) -> DataFrame:
    flat = training.flatten_training(_training_table(spark, base))
    return evaluation.top_correlated_features(flat, training.feature_names() + ["labeled_target"], "labeled_target")


def _classify(spark: SparkSession, base: str, name: str, **kw) -> DataFrame:
    return classify.classify_daily_generation(
        _current(spark, base), tables.forecasts(spark, base), job_dir(spark, name, base), **kw)


def classify_daily_generation(spark: SparkSession, base: str) -> DataFrame:
    return _classify(spark, base, "classify_daily_generation")


def classify_daily_generation_temperature(spark: SparkSession, base: str) -> DataFrame:
    return _classify(spark, base, "classify_daily_generation_temperature",
                     monthly_temps=tables.monthly_temps(spark, base), label_kind="temperature")


def classify_daily_generation_no_leak(spark: SparkSession, base: str) -> DataFrame:
    return _classify(spark, base, "classify_daily_generation_no_leak", exclude=("mean_mid_day",), fit_on="train")


def classify_daily_generation_chronological(spark: SparkSession, base: str) -> DataFrame:
    return _classify(spark, base, "classify_daily_generation_chronological", split="chronological")


def classify_daily_generation_cv(spark: SparkSession, base: str) -> DataFrame:
    return _classify(spark, base, "classify_daily_generation_cv", model_kind="cv")


# Fleet reports ----------------------------------------------------------------------------------

def site_daily_energy(spark: SparkSession, base: str) -> DataFrame:
    return reports.site_daily_energy(_current(spark, base), tables.sites(spark, base))


def label_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Labels and weather days are stored first, so that the counts and the join read small tables."""
    folder, cur = job_dir(spark, "label_coverage", base), _current(spark, base)
    lab = write_small(labels.label_by_peak_fraction(cur), f"{folder}/labels")
    days = weather.day_ahead_rows(tables.forecasts(spark, base)).select("site_id", F.col("t").cast("date").alias("date")).distinct()
    w = write_small(days, f"{folder}/weather_days")
    return reports.label_coverage(cur.select("site_id"), lab, w, w.join(lab, ["site_id", "date"]))


# Streams --------------------------------------------------------------------------------------

def stream_readings_upsert(spark: SparkSession, base: str) -> DataFrame:
    from solarspark.streaming import readings as st
    return st.stream_readings_upsert(spark, tables.table_path(base, "pv_readings"),
                                     job_dir(spark, "stream_readings_upsert", base))


def stream_resample_readings(spark: SparkSession, base: str) -> DataFrame:
    from solarspark.streaming import readings as st
    return st.stream_resample_readings(spark, tables.table_path(base, "pv_readings"),
                                       job_dir(spark, "stream_resample_readings", base))


def stream_daily_labels(spark: SparkSession, base: str) -> DataFrame:
    from solarspark.streaming import readings as st
    return st.stream_daily_labels(spark, tables.table_path(base, "pv_readings"),
                                  job_dir(spark, "stream_daily_labels", base))
