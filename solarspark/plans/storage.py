"""Writing job results as Parquet tables in the shared folder and reading them back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Rows of a stored table that one task takes, about 25 MB of readings.
ROWS_PER_TASK = 500_000


def partitions(spark: SparkSession, rows: int) -> tuple[int, ...]:
    """The number of partitions for ``rows`` rows, to be passed to a repartition; nothing where the session's suffices."""
    n = -(-rows // ROWS_PER_TASK)
    return (n,) if n > int(spark.conf.get("spark.sql.shuffle.partitions")) else ()


def write_keyed(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Overwrite ``path`` with ``df`` range-partitioned and sorted by ``keys``; return the stored rows.

    Range partitioning on the full key splits a hot site across files, and sorted files give the
    Parquet reader tight min/max statistics, so scans by site and time skip most row groups.
    """
    return write_sorted(df.repartitionByRange(*keys), path, keys)


def write_sorted(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Overwrite ``path`` with ``df``, which is dealt out by ranges of ``keys`` already; return the stored rows."""
    df.sortWithinPartitions(*keys).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_small(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with a small table (one row per site-day or fewer) and return it.

    No range partitioning: its sampling pass costs more than the layout gains for such tables.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_by: str | Sequence[str], sort_by: Sequence[str] = (), rows: int = 0) -> None:
    """Replace only the partitions present in ``df``; other partitions stay as they are.

    ``rows`` is how many rows ``df`` has, if that is known: a large table then goes to more tasks.
    """
    partition_by = [partition_by] if isinstance(partition_by, str) else [*partition_by]
    keys = [*partition_by, *sort_by]
    # Range partitioning on the partition column and then the sort keys lets one large
    # partition value spread over several tasks while each task writes few files.
    out = df.repartitionByRange(*partitions(df.sparkSession, rows), *keys).sortWithinPartitions(*keys)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def existing(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """The stored table, or None before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def replace_partitions(df: DataFrame, path: str, partition_by: str, sort_by: Sequence[str], covered: DataFrame) -> DataFrame:
    """Replace the partitions of all ``covered`` values, those without a row in ``df`` too; return the whole table.

    A partition that ends up empty is overwritten by a row that has no ``sort_by`` value, which reading leaves out.
    """
    markers = covered.select(partition_by).distinct()
    write_partitioned(df.unionByName(markers, allowMissingColumns=True), path, partition_by, sort_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).where(F.col(sort_by[0]).isNotNull()).select(*df.columns)


def write_days(df: DataFrame, path: str, day: str, sort_by: Sequence[str]) -> DataFrame:
    """Replace the whole table by ``df`` partitioned by ``day``, so days of earlier runs go; return the stored rows."""
    (df.repartitionByRange(day, *sort_by).sortWithinPartitions(day, *sort_by)
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(day).parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
