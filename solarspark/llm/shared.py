"""Tables that a job writes for its own later steps, in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from solarspark.session import shared_dir

#: Bytes of rows that a Python worker gets at once.
BATCH = 4 << 20
_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def new_path(spark: SparkSession, name: str) -> str:
    """A path that nothing has used, so runs side by side never meet."""
    return f"{shared_dir(spark)}/solarspark/{name}-{uuid.uuid4().hex}"


@contextmanager
def bounded_batches(spark: SparkSession) -> Iterator[None]:
    """What runs within it hands rows to Python by ``BATCH`` bytes, so memory doesn't grow with the length of texts.

    A limit that the session names itself stays.
    """
    if spark.conf.get(_LIMIT, None) is not None:
        yield
        return
    spark.conf.set(_LIMIT, str(BATCH))
    try:
        yield
    finally:
        spark.conf.unset(_LIMIT)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` and read it back: later steps start from files that outlive any executor."""
    path = new_path(df.sparkSession, name)
    with bounded_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
