"""Hand-derived cases for the rules that are easy to get wrong."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from builders import forecast, forecasts_df, reading, readings_df, sites_df, ts
from solarspark.functions import timefns as tf
from solarspark.operators import evaluation, forecasts as fc, labels, readings as rd, training, weather
from solarspark.schemas import HOLIDAYS_SCHEMA, MONTHLY_TEMPS_SCHEMA


def test_peak_fraction_labels_follow_cleaning_rules(spark):
    rows = [
        reading("2022-05-31 12:00:00", 10, 100.0, 0.0),     # before the range: not the peak
        reading("2022-06-01 10:55:00", 10, 6.0, 4.0, 99.0),  # not midday, sets the peak of 10
        reading("2022-06-01 11:00:00", 10, 1.0, 1.0, None),  # kept: '_nc' is not a channel
        reading("2022-06-01 16:55:00", 10, 3.0, 1.0),        # hour 16 is midday
        reading("2022-06-01 17:00:00", 10, 0.0, 0.0),        # hour 17 is not
        reading("2022-06-02 12:00:00", 10, 2.0, 0.5),        # below the threshold
        reading("2022-06-02 12:05:00", 10, 50.0, None),      # dropped, not zero-filled
        reading("2022-06-03 08:00:00", 10, 1.0, 1.0),        # no midday reading, no row
        reading("2023-08-30 12:00:00", 10, 100.0, 0.0),      # the end is exclusive
    ]
    out = labels.label_by_peak_fraction(rd.current_readings(readings_df(spark, rows)))
    got = sorted((r.date.isoformat(), r.mean_mid_day, r.pv_labeled) for r in out.collect())
    assert got == [("2022-06-01", 3.0, "1"), ("2022-06-02", 2.5, "0")]


def test_latest_revision_wins_and_nan_is_lowest(spark):
    t = "2022-06-01 12:00:00"
    base = reading(t, 10, 1.0, 1.0)
    later = base[:3] + (5.0, 5.0, 0.0, 0.0, base[1] + dt.timedelta(days=2))
    nan_tie = later[:3] + (float("nan"),) + later[4:]
    out = rd.current_readings(readings_df(spark, [base, later, nan_tie, base])).collect()
    assert len(out) == 1 and out[0].pv_1 == 5.0


def test_daily_weather_statistics_skip_missing_and_wrap_midnight(spark):
    m = ["air_temp", "cloudOpacity", "dhi", "dni", "dni10", "dni90", "ebh", "ghi", "ghi10", "ghi90"]
    vals = [("2022-06-01 01:55:00", 10.0), ("2022-06-01 02:00:00", 100.0), ("2022-06-01 10:55:00", float("nan")),
            ("2022-06-01 11:00:00", 40.0), ("2022-06-02 05:00:00", 7.0)]
    df = spark.createDataFrame([(1, ts(t), g) for t, g in vals], "site_id long, t timestamp_ntz, ghi double")
    rows = df.select("site_id", "t", *[(tf.nan_to_null("ghi") if c == "ghi" else F.lit(1.0)).alias(c) for c in m])
    out = {r.date.isoformat(): r for r in weather.daily_statistics(rows).collect()}
    d1, d2 = out["2022-06-01"], out["2022-06-02"]
    assert (d1["mean"].ghi, d1["max"].ghi, d1["min"].ghi) == (50.0, 100.0, 10.0)
    assert (d1["mean_mid"].ghi, d1["max_mid"].ghi, d1["min_mid"].ghi) == (25.0, 40.0, 10.0)
    assert (d1["hour"], d1["doy"]) == (6.0, 152.0)
    assert (d2["mean"].ghi, d2["max"].ghi, d2["min"].ghi) == (7.0, 7.0, 7.0)
    assert d2["mean_mid"] is not None and d2["mean_mid"].ghi is None and d2["n_mid"] == 0
    assert math.isclose(d1["sin_doy"], math.sin(2 * math.pi * 152 / 365))


def test_merge_of_six_tables_equals_fused_aggregate(spark, sf001):
    from solarspark.sources import tables
    from support import spark_rows
    rows = weather.day_ahead_rows(tables.forecasts(spark, sf001))
    fused = weather.daily_statistics(rows).select(*weather.FEATURE_COLUMNS)
    merged = weather.merge_daily_tables(weather.daily_tables(rows))
    assert spark_rows(fused) == spark_rows(merged)


def test_forecast_run_selection_uses_half_open_window(spark):
    issue = "2022-06-01 06:45:00"
    rows = [forecast(1, issue, lead) for lead in (5, 10, 12, 965, 970)]
    rows += [forecast(1, "2022-06-01 06:40:00", 60), forecast(1, "2022-06-01 06:50:00", 60)]
    days = spark.createDataFrame([(1, dt.date(2022, 6, 1))], "site_id long, date date")
    hol = spark.createDataFrame([], HOLIDAYS_SCHEMA)
    out = fc.backfill_forecasts(days, forecasts_df(spark, rows), sites_df(spark), hol, hours=16).collect()
    assert sorted(r.time for r in out) == [ts("2022-06-01 06:55:00"), ts("2022-06-01 06:57:00"),
                                           ts("2022-06-01 22:50:00")]
    assert {r.date for r in out} == {dt.date(2022, 6, 1)}


def test_anchor_day_matches_issue_window_near_midnight(spark):
    times = ["2022-06-01 23:44:59", "2022-06-01 23:45:00", "2022-06-01 23:49:59", "2022-06-01 23:50:00"]
    df = spark.createDataFrame([(ts(t),) for t in times], "time timestamp_ntz")
    out = {r.time: r.d for r in df.select("time", fc.anchor_day("time", anchor_hour=0).alias("d")).collect()}
    # With the anchor at 00:00 of day d, the window [d − 15 min, d − 10 min) is the evening before.
    assert [out[ts(t)] for t in times] == [None, dt.date(2022, 6, 2), dt.date(2022, 6, 2), None]


def test_daylight_saving_repeated_and_skipped_hours(spark):
    df = spark.createDataFrame([(ts("2022-04-02 15:30:00"),), (ts("2022-04-02 16:30:00"),),
                                (ts("2022-10-01 15:55:00"),), (ts("2022-10-01 16:00:00"),)], "time timestamp_ntz")
    local = [r[0] for r in df.select(tf.to_local("time", "Australia/Melbourne")).collect()]
    assert local == [ts("2022-04-03 02:30:00"), ts("2022-04-03 02:30:00"), ts("2022-10-02 01:55:00"),
                     ts("2022-10-02 03:00:00")]
    # The last text is deliberately malformed, made up for the test.
    text = spark.createDataFrame([("2022-04-03 02:30:00+11:00",), ("2022-04-03 02:30:00+10:00",), ("garbage",)], "dates string")
    parsed = text.select(tf.wall_clock("dates"), tf.offset_minutes("dates"), tf.utc_from_offset_text("dates")).collect()
    assert [tuple(r) for r in parsed] == [(ts("2022-04-03 02:30:00"), 660, ts("2022-04-02 15:30:00")),
                                          (ts("2022-04-03 02:30:00"), 600, ts("2022-04-02 16:30:00")),
                                          (None, None, None)]


def test_temperature_labels_attach_by_position(spark):
    temps = spark.createDataFrame([(1, 2022, 6, [10.0, 12.0]), (1, 2022, 7, [14.0, 16.0]), (1, 2022, 8, [18.0, 20.0, 22.0])],
                                  MONTHLY_TEMPS_SCHEMA)
    melted = [r.value for r in labels.melt_monthly_series(temps).orderBy("seq").collect()]
    assert melted == [10.0, 12.0, 0.0, 14.0, 16.0, 0.0, 18.0, 20.0, 22.0]
    rows = [reading(f"2022-06-{d:02d} 12:00:00", 10, 1.0, 1.0) for d in range(1, 12)]
    out = labels.label_by_temperature(rd.current_readings(readings_df(spark, rows)), temps, n=8).orderBy("date").collect()
    assert [r.pv_labeled for r in out] == list("01011011")
    mean = labels.mean_temperature(labels.attach_by_position(rd.current_readings(readings_df(spark, rows)), temps, n=8))
    assert mean.first().threshold == 11.25


def test_standardize_uses_population_sd_and_zeroes_constants(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, c double")
    out = training.standardize(df, ["x", "c"]).collect()
    assert [round(r.x, 6) for r in out] == [-1.224745, 0.0, 1.224745]
    assert all(r.c == 0.0 for r in out)


def test_split_sizes(spark):
    rows = spark.createDataFrame([(1, dt.date(2022, 6, 1) + dt.timedelta(days=i), float(i % 2)) for i in range(195)],
                                 "site_id long, date date, labeled_target double")
    rnd = {r.split: r["count"] for r in training.random_split(rows).groupBy("split").count().collect()}
    assert rnd == {"train": 146, "test": 49}
    chrono = training.chronological_split(rows)
    assert {r.split: r["count"] for r in chrono.groupBy("split").count().collect()} == {"train": 165, "test": 30}
    last_train = chrono.where("split = 'train'").agg(F.max("date")).first()[0]
    first_test = chrono.where("split = 'test'").agg(F.min("date")).first()[0]
    assert last_train < first_test


def test_classification_report_example(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0), (1.0, 0.0), (0.0, 0.0), (0.0, 1.0)],
                               "labeled_target double, prediction double")
    rep = {r.label: r for r in evaluation.classification_report(df).collect()}
    assert rep["accuracy"].f1 == pytest.approx(0.6) and rep["accuracy"].precision is None
    assert (rep["0"].precision, rep["0"].recall, rep["0"].f1, rep["0"].support) == (0.5, 0.5, 0.5, 2)
    for k in ("precision", "recall", "f1"):
        assert rep["1"][k] == pytest.approx(2 / 3)
        assert rep["macro avg"][k] == pytest.approx(0.583333, abs=1e-6)
        assert rep["weighted avg"][k] == pytest.approx(0.6)
    assert rep["weighted avg"].support == 5


def test_report_never_predicted_class_scores_zero(spark):
    df = spark.createDataFrame([(1.0, 1.0), (0.0, 1.0)], "labeled_target double, prediction double")
    rep = {r.label: r for r in evaluation.classification_report(df).collect()}
    assert (rep["0"].precision, rep["0"].recall, rep["0"].f1) == (0.0, 0.0, 0.0)


def test_holiday_flag_trims_region_and_counts_once(spark):
    sites = sites_df(spark, [(1, "k", "Australia/Melbourne", -37.8, 145.0, " vic ", "3000", 5.0, 5, None, "fc", "{}")])
    hol = spark.createDataFrame([("VIC", dt.date(2022, 6, 13), "a"), ("VIC", dt.date(2022, 6, 13), "b"),
                                 ("VIC", dt.date(2022, 6, 13), "a")], HOLIDAYS_SCHEMA)
    # 2022-06-12 14:30 UTC is 2022-06-13 00:30 in Melbourne.
    f = forecasts_df(spark, [forecast(1, "2022-06-12 14:00:00", 30), forecast(2, "2022-06-12 14:00:00", 30)])
    out = {r.site_id: r for r in fc.flag_holidays(f, sites, hol).collect()}
    assert len(out) == 2 and out[1].Is_Holiday == 1.0 and out[1].local_date == dt.date(2022, 6, 13)
    assert out[2].Is_Holiday == 0.0 and out[2].local_date is None


def test_pv_channel_names_are_matched_case_sensitively():
    assert rd.pv_channels(["site_id", "pv_1", "pv_2", "pv_3_nc", "PV_4", "pv_all", "load_kw"]) == ["pv_1", "pv_2", "pv_all"]
    with pytest.raises(ValueError):
        rd.pv_channels(["site_id", "load_kw"])


def test_daytime_flag_brackets_melbourne_sunrise_and_sunset(spark):
    # Sunrise about 07:36 and sunset about 17:07 local (UTC+10) on 2022-06-21 in Melbourne.
    sites = sites_df(spark)
    times = ["2022-06-20 21:20:00", "2022-06-20 21:50:00", "2022-06-21 06:55:00", "2022-06-21 07:20:00"]
    df = readings_df(spark, [(1, ts(t), "x", 1.0, 1.0, 0.0, 0.0, ts(t)) for t in times])
    out = {r.time: r.day_flag for r in rd.flag_daytime(df, sites).collect()}
    assert [out[ts(t)] for t in times] == [False, True, True, False]
    lost = sites_df(spark, [(1, "k", "Australia/Melbourne", None, None, "VIC", "3000", 5.0, 5, None, None, "{}")])
    assert all(r.day_flag is None for r in rd.flag_daytime(df, lost).collect())


def test_horizon_ends_are_inclusive(spark):
    leads = [-5, 9, 10, 12, 965, 966, 1445, 1450]
    f = forecasts_df(spark, [forecast(1, "2022-06-01 06:45:00", lead) for lead in leads])
    assert sorted(r.forecasttimeoffset for r in fc.filter_horizon(f, 16).collect()) == [10, 12, 965]
    hol = spark.createDataFrame([], HOLIDAYS_SCHEMA)
    fetched = fc.fetch_forecasts(f, sites_df(spark), hol, hours=24).collect()
    assert sorted(r.time for r in fetched)[-1] == ts("2022-06-02 06:50:00")  # lead 1445 kept
    assert len(fetched) == 5 and {r.anchor for r in fetched} == {dt.date(2022, 6, 1)}


def test_wrapping_hours_keep_fifteen_of_twenty_four(spark):
    f = forecasts_df(spark, [forecast(1, "2022-06-01 00:00:00", 60 * h + 30) for h in range(24)])
    hours = sorted(r.valid_time.hour for r in fc.filter_wrapping_hours(f).collect())
    assert hours == [0, 1] + list(range(11, 24))
