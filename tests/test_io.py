"""CSV round trips keep wall clocks, NULLs and NaN; scans bound their rows."""

import os
import tempfile

import pytest

from builders import reading, readings_df, sites_df
from solarspark.operators import readings as rd
from solarspark.schemas import SITES_SCHEMA
from solarspark.sources import csv as csvio
from solarspark.sources import scans, tables
from support import spark_rows


def test_write_then_read_csv_is_exact(spark, sf001):
    cur = rd.current_readings(tables.readings(spark, sf001))
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    csvio.write_csv(cur, path)
    csvio.write_csv(cur, path)  # a second write replaces the first
    back = csvio.read_readings_csv(spark, path, index_column=False)
    assert spark_rows(back) == spark_rows(cur)


def test_read_readings_csv_with_index_and_markers(spark):
    folder = tempfile.mkdtemp(prefix="csvin-")
    # Two made-up readings with the missing-value markers a saved CSV carries.
    with open(os.path.join(folder, "r.csv"), "w") as fh:
        fh.write(",site_id,time,dates,pv_1,pv_2,pv_3_nc,load_kw,received_at\n")
        fh.write("0,7,2022-06-01 02:00:00,2022-06-01 12:00:00+10:00,1.5,NA,NaN,,2022-06-01 02:01:00\n")
        fh.write("1,7,2022-10-01 16:00:00,2022-10-02 03:00:00+11:00,NaN,2.0,0.0,1.0,2022-10-01 16:00:00\n")
    rows = csvio.read_readings_csv(spark, folder).orderBy("time").collect()
    assert rows[0].pv_2 is None and rows[0].load_kw is None and rows[0].pv_3_nc != rows[0].pv_3_nc
    assert str(rows[1].time) == "2022-10-01 16:00:00" and rows[1].dates == "2022-10-02 03:00:00+11:00"
    assert rows[1].pv_1 != rows[1].pv_1 and rows[1].pv_2 == 2.0


def test_read_csv_object_round_trip_and_missing_object(spark):
    bucket = tempfile.mkdtemp(prefix="bucket-")
    # Made-up config text for the test, with quotes, commas and a line break as site configs carry.
    cfg = '{"meter": "m,1", "inverters": ["a", "b"]}\nnext line'
    s = sites_df(spark, [(1, "k-1", "Australia/Sydney", None, 151.2, "NSW ", "0200", 5.5, None, None, None, cfg)])
    (s.coalesce(1).write.option("header", True).option("escape", '"').option("ignoreTrailingWhiteSpace", False)
     .csv(f"file://{bucket}/sites.csv"))
    back = csvio.read_csv_object(spark, bucket, "sites.csv", SITES_SCHEMA, scheme="file")
    assert spark_rows(back) == spark_rows(s)
    with pytest.raises(Exception):
        csvio.read_csv_object(spark, bucket, "absent.csv", SITES_SCHEMA, scheme="file").collect()


def test_scan_readings_open_end_takes_now(spark):
    rows = [reading(f"2022-06-0{d} 12:00:00", 10, 1.0, 1.0) for d in range(1, 6)]
    df = readings_df(spark, rows)
    got = scans.scan_readings(df, 1, "2022-06-02 00:00:00", now="2022-06-04 02:00:00").collect()
    assert [r.time.day for r in got] == [2, 3]  # the end instant itself is excluded
    with pytest.raises(ValueError):
        scans.scan_readings(df, 1, "2022-06-02 00:00:00")


def test_append_batches_keeps_repeats_and_fills_missing_columns(spark):
    from solarspark.operators.training import append_batches
    a = spark.createDataFrame([(1, 1.0), (1, 1.0)], "site_id long, pv_1 double")
    b = spark.createDataFrame([(2, 2.0, "x")], "site_id long, pv_1 double, extra string")
    out = sorted(tuple(r) for r in append_batches(a, b).collect())
    assert out == [(1, 1.0, None), (1, 1.0, None), (2, 2.0, "x")]
