"""Archive of delivered forecasts, partitioned by the UTC day of issue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from solarspark.plans.storage import write_partitioned
from solarspark.schemas import FORECASTS_SCHEMA

ISSUE_DAY = "issue_date"
ARCHIVE_SCHEMA = T.StructType([*FORECASTS_SCHEMA.fields, T.StructField(ISSUE_DAY, T.DateType())])


def archive(forecasts: DataFrame, path: str) -> None:
    """Take in delivered forecasts: their issue days are replaced, all other days stay as they are."""
    rows = forecasts.select(*[f.name for f in FORECASTS_SCHEMA.fields], F.col("time").cast("date").alias(ISSUE_DAY))
    write_partitioned(rows, path, ISSUE_DAY, ("site_id", "time"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The whole archive; ``scan_forecasts`` on it reads only the days of its window."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)
