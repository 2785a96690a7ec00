"""Small dimension tables joined to large fact tables.

A dimension is broadcast only after its row count has been checked against a bound; past the
bound the join is left to Spark's shuffle joins, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes a dimension may take when broadcast to every executor, by an estimate of its row width.
BROADCAST_BYTES = 64 * 1024 * 1024
# Assumed widths of a value of each type; strings are short codes and zone names here.
_WIDTH = {"string": 32, "date": 4, "int": 4, "boolean": 1}


def row_width(df: DataFrame) -> int:
    return sum(_WIDTH.get(f.dataType.typeName(), 8) for f in df.schema.fields) + 8


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES, bound: DataFrame | None = None) -> DataFrame:
    """``broadcast(df)`` when its rows fit ``max_bytes`` by the width estimate, else ``df``.

    The rows counted are those of ``bound`` when given, a plain scan with at least as many rows
    as ``df`` (for example its input before a distinct), so the check is a single narrow job.
    Counting stops at the bound, so checking a large dimension costs at most that many rows.
    """
    row_limit = max(1, max_bytes // row_width(df))
    n = (bound if bound is not None else df).limit(row_limit + 1).count()
    return F.broadcast(df) if n <= row_limit else df


def site_dimension(sites: DataFrame, columns=("tz", "lat", "lon", "region")) -> DataFrame:
    """One narrow row per site (site_id is the table's key): only the columns a join needs."""
    return bounded_broadcast(sites.select("site_id", *columns))


def normalized_region(c="region"):
    return F.upper(F.trim(F.col(c)))


def holiday_dimension(holidays: DataFrame) -> DataFrame:
    """Distinct (region, date) pairs; repeated rows and second names of a day count once."""
    dim = (holidays.select(normalized_region("region").alias("holiday_region"), F.col("date").alias("holiday_date"))
           .where(F.col("holiday_region").isNotNull() & F.col("holiday_date").isNotNull())
           .distinct())
    return bounded_broadcast(dim, bound=holidays.select("region", "date"))
