"""Streaming upserts survive restarts and repeated batches and end at the batch results."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from solarspark.operators import labels, readings as rd
from solarspark.sources import tables
from solarspark.streaming import readings as st
from support import spark_rows


@pytest.fixture(scope="module")
def split_source(spark, sf001):
    """pv_readings split into four files, late rows last, as a landing folder would hold them."""
    src = tempfile.mkdtemp(prefix="landing-")
    r = tables.readings(spark, sf001)
    ordered = r.withColumn("_k", F.ntile(4).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("received_at")))
    for k in range(1, 5):
        ordered.where(F.col("_k") == k).drop("_k").coalesce(1).write.parquet(f"{src}/part{k}")
    return src, r


def _landing(src, upto):
    """A landing folder holding the first ``upto`` files."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    for k in range(1, upto + 1):
        part = f"{src}/part{k}"
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), os.path.join(folder, f"part{k}-{f}"))
    return folder


def test_upsert_resumes_after_stop(spark, split_source):
    src, raw = split_source
    root = tempfile.mkdtemp(prefix="store-")
    first = _landing(src, 2)
    st.stream_readings_upsert(spark, first, root, max_files_per_trigger=1, parts=1)
    # Restart with the rest of the files landed in the same folder.
    for k in (3, 4):
        part = f"{src}/part{k}"
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), os.path.join(first, f"part{k}-{f}"))
    out = st.stream_readings_upsert(spark, first, root, max_files_per_trigger=1, parts=1)
    assert spark_rows(out) == spark_rows(rd.current_readings(raw))


def test_applying_a_batch_twice_changes_nothing(spark, split_source):
    src, raw = split_source
    store = st.ReadingsStore(tempfile.mkdtemp(prefix="store2-"), parts=2)
    batch = raw.where("site_id % 2 = 0")
    rest = raw.where("site_id % 2 = 1")
    for i, b in ((0, batch), (0, batch), (1, rest), (2, batch)):
        store.merge_readings(b, i)
    assert spark_rows(store.current()) == spark_rows(rd.current_readings(raw))


def test_streamed_labels_and_buckets_equal_batch_results(spark, split_source):
    src, raw = split_source
    folder = _landing(src, 4)
    root = tempfile.mkdtemp(prefix="store3-")
    lab = st.stream_daily_labels(spark, folder, root, max_files_per_trigger=2, parts=1, buckets=2)
    assert spark_rows(lab) == spark_rows(labels.label_by_peak_fraction(rd.current_readings(raw)))
    root2 = tempfile.mkdtemp(prefix="store4-")
    res = st.stream_resample_readings(spark, folder, root2, max_files_per_trigger=2, parts=1, buckets=2)
    assert spark_rows(res) == spark_rows(rd.resample_readings(rd.current_readings(raw)))


def test_revision_that_empties_a_day_removes_its_label(spark):
    from builders import reading, readings_df
    store = st.ReadingsStore(tempfile.mkdtemp(prefix="store5-"), parts=1, buckets=1)
    first = [reading("2022-06-01 12:00:00", 10, 2.0, 2.0), reading("2022-06-02 12:00:00", 10, 4.0, 4.0)]
    batch = readings_df(spark, first)
    store.merge_readings(batch, 0)
    store.refresh_labels(batch)
    assert store.labels().count() == 2
    # A later revision of the only 2022-06-02 reading loses a channel, so that day has no label.
    late = first[1][:4] + (None,) + first[1][5:7] + (first[1][7] + __import__("datetime").timedelta(days=1),)
    batch2 = readings_df(spark, [late])
    store.merge_readings(batch2, 1)
    store.refresh_labels(batch2)
    got = [(r.date.isoformat(), r.pv_labeled) for r in store.labels().collect()]
    assert got == [("2022-06-01", "1")]


def test_stop_within_an_overwrite_loses_nothing(spark, monkeypatch):
    """The batch that was stopped runs again and ends at the same rows, though its partitions were half gone."""
    from builders import reading, readings_df
    store = st.ReadingsStore(tempfile.mkdtemp(prefix="store6-"), parts=2)
    rows = [reading(f"2022-06-01 {h:02d}:00:00", 10, float(h), 2.0) for h in range(20)]
    store.merge_readings(readings_df(spark, rows), 0)
    late = readings_df(spark, [r[:3] + (9.5,) + r[4:7] + (r[7] + dt.timedelta(days=1),) for r in rows[:3]])
    write = st.write_partitioned

    def stop(df, path, *how):
        write(df.where("hour(time) % 3 = 0"), path, *how)  # what a stopped overwrite may leave
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(st, "write_partitioned", stop)
        with pytest.raises(KeyboardInterrupt):
            store.merge_readings(late, 1)
    assert store.current().count() < 20
    store.merge_readings(late, 1)
    assert spark_rows(store.current()) == spark_rows(rd.current_readings(readings_df(spark, rows).union(late)))


def test_another_number_of_parts_is_refused(spark):
    from builders import reading, readings_df
    root = tempfile.mkdtemp(prefix="store7-")
    batch = readings_df(spark, [reading("2022-06-01 12:00:00", 10, 2.0, 2.0)])
    st.ReadingsStore(root, parts=4).merge_readings(batch, 0)
    with pytest.raises(ValueError, match="4 hash parts"):
        st.ReadingsStore(root, parts=7).merge_readings(batch, 1)
    assert st.ReadingsStore(root, parts=4).current().count() == 1


def test_a_batch_is_read_from_its_files(spark, split_source, monkeypatch):
    """Cached, a batch would be held unpacked, and each task would read its whole share of it again."""
    from pyspark import StorageLevel
    levels, merge = [], st.ReadingsStore.merge_readings

    def watch(store, batch, batch_id):
        levels.append(batch.storageLevel)
        return merge(store, batch, batch_id)

    monkeypatch.setattr(st.ReadingsStore, "merge_readings", watch)
    st.stream_readings_upsert(spark, _landing(split_source[0], 1), tempfile.mkdtemp(prefix="store8-"), parts=1)
    assert levels == [StorageLevel.NONE]


def test_a_large_batch_goes_to_more_tasks_than_the_session_has_partitions(spark, monkeypatch):
    from builders import reading, readings_df
    from solarspark.plans import storage
    monkeypatch.setattr(storage, "ROWS_PER_TASK", 10)
    number = int(spark.conf.get("spark.sql.shuffle.partitions"))
    raw = readings_df(spark, [reading(f"2022-06-01 {h:02}:{m:02}:00", 10, float(h), float(m)) for h in range(20) for m in range(0, 60, 2)])
    root = tempfile.mkdtemp(prefix="store-large-")
    store = st.ReadingsStore(root)
    store.refresh_resampled(store.merge_readings(raw, 0))
    assert len([f for f in os.listdir(f"{root}/batches/0/rows") if f.endswith(".parquet")]) > 2 * number
    assert spark_rows(store.current()) == spark_rows(rd.current_readings(raw))
    assert spark_rows(store.resampled()) == spark_rows(rd.resample_readings(rd.current_readings(raw)))
