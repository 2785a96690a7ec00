"""Headed CSV files for readings and site tables, typed by a declared schema.

Every column is read as text and then cast, so wall-clock timestamps never pass through the
session time zone, and the textual markers of a missing value are handled explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from solarspark.schemas import READINGS_SCHEMA, SITES_SCHEMA

MISSING_MARKERS = ("", "NA")
# Text that never occurs in the files, so the reader itself turns no field into NULL and the
# missing markers above decide instead.
NO_NULL_TEXT = "\u0001"


def _typed(text: str, dtype: T.DataType, missing: Sequence[str]) -> F.Column:
    c = F.col(text)
    present = c.isNotNull() & ~F.trim(c).isin(*missing)
    if isinstance(dtype, T.StringType):
        return F.when(c.isNotNull() & ~c.isin(*[m for m in missing if m]), c)
    return F.when(present, F.trim(c).try_cast(dtype.simpleString()))


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType, index_column: bool = False,
                   missing: Sequence[str] = MISSING_MARKERS, multiline: bool = True) -> DataFrame:
    """Headed CSV to ``schema``; a leading unnamed index column is dropped when present."""
    names = (["_index"] if index_column else []) + [f.name for f in schema.fields]
    text_schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    raw = (spark.read.schema(text_schema).option("header", True).option("multiLine", multiline)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("escape", '"').option("nullValue", NO_NULL_TEXT).option("emptyValue", "").csv(path))
    return raw.select(*[_typed(f.name, f.dataType, missing).alias(f.name) for f in schema.fields])


def read_readings_csv(spark: SparkSession, path: str, index_column: bool = True) -> DataFrame:
    """Readings saved as headed CSV: eight typed columns, NA and empty as NULL, NaN kept."""
    # Readings hold no line breaks, so large files can be split among tasks.
    return read_typed_csv(spark, path, READINGS_SCHEMA, index_column=index_column, multiline=False)


def object_uri(bucket: str, key: str, scheme: str | None = "s3a") -> str:
    """The store URI of ``key`` in ``bucket``; with no scheme, ``bucket`` is already a folder URI."""
    if scheme is None:
        return f"{bucket.rstrip('/')}/{key.lstrip('/')}"
    if scheme == "file":
        return f"file:///{bucket.strip('/')}/{key.lstrip('/')}"
    return f"{scheme}://{bucket.strip('/')}/{key.lstrip('/')}"


def read_csv_object(spark: SparkSession, bucket: str, key: str, schema: T.StructType = SITES_SCHEMA,
                    scheme: str | None = "s3a") -> DataFrame:
    """A UTF-8 headed CSV object addressed by bucket and key through the store's file system.

    Only an empty field is NULL; text such as ``NA`` stays. A missing object fails the read; it is
    never an empty result.
    """
    return read_typed_csv(spark, object_uri(bucket, key, scheme), schema, index_column=False, missing=("",))


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV folder, no index column: wall-clock timestamps, NULL empty, NaN as NaN.

    Timestamps without zone are written with the fraction of a second they have, if any. Writing again to the same
    folder replaces its content.
    """
    clocks = {f.name: F.col(f.name).cast("string") for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)}
    (df.withColumns(clocks).write.mode("overwrite").option("header", True).option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("escape", '"').csv(path))
