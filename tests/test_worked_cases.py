"""Hand-worked cases of the energy report, class weights and CSV objects."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from solarspark.operators.reports import site_daily_energy
from solarspark.operators.training import balanced_class_weights
from solarspark.schemas import READINGS_SCHEMA
from solarspark.sources.csv import read_csv_object


def hour_at_six_kilowatts(spark, start, offset_hours, interval, tz="Australia/Melbourne"):
    """The energy report of one hour of made-up readings that starts at the UTC instant ``start``."""
    times = [start + dt.timedelta(minutes=m) for m in range(0, 60, interval or 5)]
    values = {"site_id": 1, "pv_1": 4.0, "pv_2": 2.0, "pv_3_nc": None, "load_kw": None}
    rows = [tuple({**values, "time": t, "received_at": t, "dates": f"{t + dt.timedelta(hours=offset_hours)}+{offset_hours}:00"}[f.name]
                  for f in READINGS_SCHEMA.fields) for t in times]
    sites = spark.createDataFrame([(1, 10.0, interval, tz)], "site_id long, capacity_kw double, interval_min int, tz string")
    return site_daily_energy(spark.createDataFrame(rows, READINGS_SCHEMA), sites).first()


@pytest.mark.parametrize("interval", [1, 5, 15, None])
def test_an_hour_at_six_kilowatts_is_six_kilowatt_hours(spark, interval):
    day = hour_at_six_kilowatts(spark, dt.datetime(2022, 7, 1, 2), 10, interval)
    assert (day.energy_kwh, day.coverage) == pytest.approx((6.0, 1 / 24))


@pytest.mark.parametrize("start,offset,tz,hours", [
    (dt.datetime(2022, 10, 2, 2), 11, "Australia/Melbourne", 23),  # clocks go forward
    (dt.datetime(2023, 4, 2, 2), 10, "Australia/Melbourne", 25),  # and back
    (dt.datetime(2022, 10, 2, 2), 10, "Australia/Brisbane", 24),
    (dt.datetime(2022, 10, 2, 2), 10, None, 24),
])
def test_coverage_is_a_share_of_the_real_day(spark, start, offset, tz, hours):
    day = hour_at_six_kilowatts(spark, start, offset, 5, tz)
    assert (day.coverage, day.capacity_factor) == pytest.approx((1 / hours, 6 / (10 * hours)))


def test_a_single_class_has_weight_one_half(spark):
    rows = spark.createDataFrame([(1,), (1,), (1,)], "labeled_target int")
    assert {r.weight for r in balanced_class_weights(rows).collect()} == {0.5}


def test_only_empty_fields_of_an_object_are_missing(spark, tmp_path):
    (tmp_path / "sites.csv").write_text("key,region\nNA,\n")
    schema = T.StructType([T.StructField("key", T.StringType()), T.StructField("region", T.StringType())])
    assert [tuple(r) for r in read_csv_object(spark, str(tmp_path), "sites.csv", schema, scheme="file").collect()] in ([("NA", None)], [("NA", "")])
