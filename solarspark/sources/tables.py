"""Load the fleet's tables from a folder of Parquet files, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("sites", "pv_readings", "solar_forecasts", "monthly_temps", "holidays")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Lazy Parquet scan of one table; filters and projections applied later reach the scan."""
    return spark.read.parquet(table_path(base, name))


def readings(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "pv_readings")


def forecasts(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "solar_forecasts")


def sites(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "sites")


def holidays(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "holidays")


def monthly_temps(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "monthly_temps")
