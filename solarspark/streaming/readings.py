"""Streaming upserts of readings and the tables derived from them.

Readings arrive as files in any split, late and revised rows included.  Each micro-batch is
merged into stored tables through ``foreachBatch``:

* **current readings**, partitioned by UTC day and a hash part of (site_id, hour), so a hot site
  spreads over many partitions; a batch rewrites only the partitions its rows touch;
* **5-minute buckets**, partitioned the same way and recomputed only for touched partitions;
* **daily PV statistics** of the touched local days, and the **day labels** of the touched sites.

All are plain Parquet tables, whose partitions Spark overwrites.  A stop may leave an overwrite half done, so
a merged batch is first stored in a folder of its own.  The stream resumes from its checkpoint and runs the
stopped batch again, which then overwrites from that folder.  The other tables are worked out from current readings alone.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from solarspark.functions import timefns as tf
from solarspark.functions.labels import threshold_label
from solarspark.operators import labels as lb
from solarspark.operators.readings import KEYS, bucket_start, current_readings, resample_readings
from solarspark.plans.storage import existing, partitions, replace_partitions, write_partitioned, write_small
from solarspark.schemas import READINGS_SCHEMA

READING_COLUMNS = [f.name for f in READINGS_SCHEMA.fields]


def stream_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Readings as a stream of Parquet files under ``path``; a single file is matched exactly."""
    reader = spark.readStream.schema(READINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and "*" not in path:
        # A file path is given as a one-file glob, which the file stream source accepts.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


@dataclass
class ReadingsStore:
    """The stored tables of a readings stream, all under ``root``."""

    root: str
    parts: int = 4
    buckets: int = 16

    def __post_init__(self) -> None:
        self.spark = SparkSession.getActiveSession()

    def _part(self) -> F.Column:
        return F.pmod(F.xxhash64(F.col("site_id"), F.hour("time")), F.lit(self.parts)).cast("int")

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(F.col("site_id")), F.lit(self.buckets)).cast("int")

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns({"day": F.col("time").cast("date"), "part": self._part()})

    def _check_layout(self) -> None:
        """Rows are found again only under the numbers that placed them, so the first write settles these."""
        path, now = f"{self.root}/layout", (self.parts, self.buckets)
        stored = existing(self.spark, path, "parts int, buckets int")
        first = stored.first() if stored is not None else None
        if first is None:
            self.spark.createDataFrame([now], "parts int, buckets int").coalesce(1).write.mode("overwrite").parquet(path)
        elif tuple(first) != now:
            raise ValueError(f"the tables under {self.root} have {first.parts} hash parts and {first.buckets} site buckets")

    # Current readings ------------------------------------------------------------------------

    def _current(self) -> DataFrame:
        """Stored readings with their partition; no rows before the first batch."""
        schema = T.StructType([*READINGS_SCHEMA.fields, T.StructField("day", T.DateType()), T.StructField("part", T.IntegerType())])
        stored = existing(self.spark, f"{self.root}/current", schema)
        return self.spark.createDataFrame([], schema) if stored is None else stored

    def current(self) -> DataFrame:
        return self._current().select(*READING_COLUMNS)

    def merge_readings(self, batch: DataFrame, batch_id: int | str) -> DataFrame:
        """Merge a batch into current readings; returns the touched (day, part) pairs.

        ``batch_id`` names the batch: running one again, whole or after a stop, leaves the same table.
        """
        self._check_layout()
        rows = self._placed(batch.select(*READING_COLUMNS))
        folder = f"{self.root}/batches/{batch_id}"
        touched = write_small(rows.groupBy("day", "part").agg(F.count(F.lit(1)).alias("n")), f"{folder}/touched")
        if existing(self.spark, f"{folder}/complete", "batch string") is None:
            old = self._in_partitions(self._current(), touched)
            n = old.count() + (touched.agg(F.sum("n")).first()[0] or 0)
            both = self._spread(rows.unionByName(old).drop("day", "part"), n, *KEYS)
            merged = self._placed(current_readings(both))
            merged.write.mode("overwrite").parquet(f"{folder}/rows")
            self.spark.createDataFrame([(str(batch_id),)], "batch string").coalesce(1).write.mode("overwrite").parquet(f"{folder}/complete")
        merged = self.spark.read.schema(rows.schema).parquet(f"{folder}/rows")
        write_partitioned(merged, f"{self.root}/current", ("day", "part"), ("site_id", "time"), merged.count())
        return touched.select("day", "part")

    def _spread(self, rows: DataFrame, n: int, *keys: str | F.Column) -> DataFrame:
        """``n`` rows dealt out by ``keys`` before they are grouped by them, if the session has too few partitions for them."""
        number = partitions(self.spark, n)
        return rows.repartition(*number, *keys) if number else rows

    def _in_partitions(self, stored: DataFrame, touched: DataFrame) -> DataFrame:
        """Stored rows of the touched partitions; other days aren't read."""
        days = [r.day for r in touched.select("day").distinct().collect()]
        return stored.where(F.col("day").isin(days)).join(F.broadcast(touched), ["day", "part"], "left_semi").select(*stored.columns)

    # 5-minute buckets ------------------------------------------------------------------------

    def refresh_resampled(self, touched: DataFrame) -> None:
        """Recompute the buckets of touched (day, part) pairs from stored current readings."""
        cur = self._in_partitions(self._current(), touched)
        n = cur.count()
        buckets = self._placed(resample_readings(self._spread(cur, n, "site_id", bucket_start("time", 5))))
        write_partitioned(buckets, f"{self.root}/resampled", ("day", "part"), ("site_id", "time"), n)

    def resampled(self) -> DataFrame:
        empty = resample_readings(self.current().limit(0))
        stored = existing(self.spark, f"{self.root}/resampled", empty.schema)
        return empty if stored is None else stored.select(*empty.columns)

    # Daily statistics and labels ---------------------------------------------------------------

    def refresh_labels(self, batch: DataFrame) -> None:
        """Recompute the statistics of the touched local days, then the labels of the touched sites' buckets.

        A local day lies within one UTC day of its own date, so its readings sit in the stored
        partitions of the day before, the day itself and the day after.
        """
        local_day = tf.wall_clock("dates").cast("date")
        touched = write_small(batch.select(local_day.alias("date"), self._bucket().alias("bucket")).distinct(), f"{self.root}/touched")
        dates = touched.select("date").where("date IS NOT NULL").distinct()
        days = [r.date for r in dates.collect()]
        if not days:
            return
        utc_days = sorted({d + dt.timedelta(days=k) for d in days for k in (-1, 0, 1)})
        cur = self._current().where(F.col("day").isin(utc_days) & local_day.isin(days)).select(*READING_COLUMNS)
        daily = replace_partitions(lb.daily_pv(cur), f"{self.root}/daily_pv", "date", ("site_id",), dates)

        buckets = touched.select("bucket").distinct()
        site = Window.partitionBy("site_id")
        labels = (daily.withColumn("bucket", self._bucket()).join(F.broadcast(buckets), "bucket", "left_semi")
                  .withColumn("threshold", F.max("pv_all").over(site) * F.lit(lb.PEAK_FRACTION)).where(F.col("n_midday") > 0)
                  .select("site_id", "date", "mean_mid_day", threshold_label("mean_mid_day", "threshold").alias("pv_labeled"), "bucket"))
        replace_partitions(labels, f"{self.root}/labels", "bucket", ("site_id", "date"), buckets)

    def labels(self) -> DataFrame:
        empty = lb.label_by_peak_fraction(self.current().limit(0))
        stored = existing(self.spark, f"{self.root}/labels", empty.schema)
        return empty if stored is None else stored.where("site_id IS NOT NULL").select(*empty.columns)


# Files per micro-batch: a first run over a large landing folder becomes many bounded batches
# instead of one batch holding the whole history.
MAX_FILES_PER_TRIGGER = 1000


def run_stream(spark: SparkSession, source: str, store: ReadingsStore, checkpoint: str, derive: tuple[str, ...] = (),
               max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> None:
    """Apply every available file of ``source`` to ``store`` and stop; progress is kept in
    ``checkpoint``, so a later run resumes after the last committed batch."""

    name = checkpoint.rstrip("/").rsplit("/", 1)[-1]  # batches are numbered by checkpoint

    # A batch isn't cached: its files are read again, only the columns that a step needs, and no task holds
    # a share of the batch in unpacked form.
    def apply(batch: DataFrame, batch_id: int) -> None:
        touched = store.merge_readings(batch, f"{name}-{batch_id}")
        if "resampled" in derive:
            store.refresh_resampled(touched)
        if "labels" in derive:
            store.refresh_labels(batch)

    q = (stream_source(spark, source, max_files_per_trigger).writeStream.foreachBatch(apply)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def stream_readings_upsert(spark: SparkSession, source: str, root: str, parts: int = 4, buckets: int = 16,
                              **kw) -> DataFrame:
    store = ReadingsStore(root, parts, buckets)
    run_stream(spark, source, store, f"{root}/_checkpoint_upsert", **kw)
    return store.current()


def stream_resample_readings(spark: SparkSession, source: str, root: str, parts: int = 4, buckets: int = 16,
                                **kw) -> DataFrame:
    store = ReadingsStore(root, parts, buckets)
    run_stream(spark, source, store, f"{root}/_checkpoint_resample", derive=("resampled",), **kw)
    return store.resampled()


def stream_daily_labels(spark: SparkSession, source: str, root: str, parts: int = 4, buckets: int = 16,
                           **kw) -> DataFrame:
    store = ReadingsStore(root, parts, buckets)
    run_stream(spark, source, store, f"{root}/_checkpoint_labels", derive=("labels",), **kw)
    return store.labels()
