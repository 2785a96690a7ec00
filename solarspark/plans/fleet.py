"""Jobs that watch the fleet, keep archives and apply stored models, each of (spark, tables folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from solarspark.operators import labels, models, monitoring, readings as rd, training, weather
from solarspark.plans.jobs import EXTRACT_RANGE, extract
from solarspark.plans.storage import write_days, write_keyed, write_small
from solarspark.schemas import READINGS_SCHEMA
from solarspark.session import job_dir
from solarspark.sources import archive, scans, tables

REJECTED = "rejected"


def _current(spark: SparkSession, base: str) -> DataFrame:
    return rd.current_readings(tables.readings(spark, base))


def archive_forecasts(spark: SparkSession, base: str) -> DataFrame:
    """Take the delivered forecasts into the archive partitioned by issue day, and return the archive."""
    path = f"{job_dir(spark, 'archive_forecasts', base)}/archive"
    archive.archive(tables.forecasts(spark, base), path)
    return archive.read_archive(spark, path)


def extract_site_readings_parquet(spark: SparkSession, base: str) -> DataFrame:
    """The 5-minute extract of all sites with site attributes, stored by UTC day; a re-run replaces the table."""
    rows = extract(_current(spark, base), tables.sites(spark, base), scans.utc_text(EXTRACT_RANGE[0]))
    return write_days(rows.withColumn("day", F.col("time").cast("date")), f"{job_dir(spark, 'extract_site_readings_parquet', base)}/table",
                      "day", ("site_id", "time"))


def split_readings(readings: DataFrame, sites: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Store every reading as accepted or rejected in one pass; return both tables, the rejected one with ``reasons``.

    They lie in the folders ``rejected=false`` and ``rejected=true`` below ``path``. A run replaces both.
    """
    checked = monitoring.rejection_reasons(readings, sites).withColumn(REJECTED, F.size("reasons") > 0)
    checked.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(REJECTED).parquet(path)
    stored = readings.sparkSession.read.schema(T.StructType([*checked.schema.fields])).parquet(path)
    return stored.where(~F.col(REJECTED)).select(*readings.columns), stored.where(REJECTED).select(*readings.columns, "reasons")


def quarantine_readings(spark: SparkSession, base: str) -> DataFrame:
    """Raw readings with an unknown site, a wrong clock, missing output or more output than the site has capacity for."""
    rows = tables.readings(spark, base).select(*[f.name for f in READINGS_SCHEMA.fields])
    return split_readings(rows, tables.sites(spark, base), f"{job_dir(spark, 'quarantine_readings', base)}/readings")[1]


def reporting_gaps(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.reporting_gaps(tables.readings(spark, base), tables.sites(spark, base))


def outage_energy(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.outage_energy(reporting_gaps(spark, base), tables.forecasts(spark, base), tables.sites(spark, base))


def forecast_skill(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.forecast_skill(_current(spark, base), tables.forecasts(spark, base), tables.sites(spark, base))


def compare_with_region(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.compare_with_region(labels.label_by_peak_fraction(_current(spark, base)), tables.sites(spark, base))


def audit_channels(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.audit_channels(_current(spark, base), tables.sites(spark, base))


def label_by_dated_temperature(spark: SparkSession, base: str) -> DataFrame:
    return labels.label_by_dated_temperature(_current(spark, base), tables.monthly_temps(spark, base))


def label_revisions(spark: SparkSession, base: str) -> DataFrame:
    return labels.label_revisions(tables.readings(spark, base))


def score_unlabelled_days(spark: SparkSession, base: str) -> DataFrame:
    """Predict high or low generation for the days with forecasts and no label, from a model of all labelled days.

    The model is stored with its scaling, so later days can be scored without fitting it again.
    """
    folder = job_dir(spark, "score_unlabelled_days", base)
    names = training.feature_names(())
    # Weather and labels are each worked out once: both the fit and the scores read them.
    days = write_keyed(weather.daily_weather_features(tables.forecasts(spark, base)), f"{folder}/weather", ["site_id", "date"])
    known = write_small(labels.label_by_peak_fraction(_current(spark, base)), f"{folder}/labels")
    table = training.flatten_training(training.build_training_table(days, known), ())
    rows = training.complete_rows(table, names)
    moments = training.feature_moments(rows, names)
    model = models.fit_logistic(training.standardize(rows, names), names)
    stored = write_small(models.model_frame(spark, model, moments), f"{folder}/model")
    unlabelled = days.join(known, ["site_id", "date"], "left_anti").select("site_id", "date", *training.flat_feature_columns(()))
    return models.score(stored, unlabelled)


def train_site_models(spark: SparkSession, base: str) -> DataFrame:
    """One high/low model per site with its scaling, stored as a table keyed by site and feature."""
    names = training.feature_names()
    table = training.build_training_table(weather.daily_weather_features(tables.forecasts(spark, base)), labels.label_by_peak_fraction(_current(spark, base)))
    rows = training.complete_rows(training.flatten_training(table), names)
    return write_small(models.fit_sites(rows, names), f"{job_dir(spark, 'train_site_models', base)}/models")
