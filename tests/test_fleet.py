"""Fleet jobs against SQL of their results, brute force and repeated runs."""

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import forecast, forecasts_df, reading, readings_df, sites_df, ts
from solarspark.operators import evaluation, forecasts as fc, intervals, labels, models, monitoring, readings as rd
from solarspark.plans import fleet, jobs
from solarspark.plans.fleet_sql import FLEET_SQL
from solarspark.plans.storage import replace_partitions
from solarspark.schemas import MONTHLY_TEMPS_SCHEMA
from solarspark.sources import archive, csv as csvio
from support import diff, duck, same_rows, spark_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(FLEET_SQL))
def test_job_matches_sql(spark, sf001, odd, scale, name):
    base = {"sf0.01": sf001, "odd": odd}[scale]
    ok, why = same_rows(getattr(fleet, name)(spark, base), duck(base), FLEET_SQL[name])
    assert ok, why


def test_windows_of_any_length_equal_brute_force(spark):
    rng = random.Random(3)
    day = ts("2022-06-01 00:00:00")

    def moment():
        return day + dt.timedelta(minutes=rng.randrange(5 * 1440))

    windows = [(rng.randrange(3), i, s := moment(), s + dt.timedelta(minutes=rng.choice([0, 5, 90, 1440, 4000]))) for i in range(60)]
    windows.append((0, 60, day + dt.timedelta(days=1, minutes=-5), day + dt.timedelta(days=1, minutes=5)))  # over midnight
    events = [(rng.randrange(3), i, moment()) for i in range(200)] + [(0, 900, day + dt.timedelta(days=1)), (0, 901, None)]
    got = intervals.join_windows(spark.createDataFrame(windows, "site_id long, w long, a timestamp_ntz, b timestamp_ntz"),
                                 spark.createDataFrame(events + events[:1], "site_id long, e long, t timestamp_ntz"), "a", "b", "t")
    want = Counter((w, e) for s, w, a, b in windows for k, e, t in events + events[:1] if s == k and t and a <= t < b)
    assert Counter((r.w, r.e) for r in got.collect()) == want
    assert want[60, 900] == 1


def test_windows_may_differ_from_day_to_day(spark):
    days = [(1, dt.date(2022, 6, 1), ts("2022-06-01 06:45:00"), ts("2022-06-01 06:50:00")),
            (1, dt.date(2022, 6, 2), ts("2022-06-01 23:50:00"), ts("2022-06-02 00:20:00"))]
    windows = spark.createDataFrame(days, "site_id long, date date, window_start timestamp_ntz, window_end timestamp_ntz")
    rows = [forecast(1, t, 60) for t in ("2022-06-01 06:45:00", "2022-06-01 06:50:00", "2022-06-01 23:55:00", "2022-06-02 00:15:00", "2022-06-02 00:20:00")]
    out = fc.forecasts_in_windows(windows, forecasts_df(spark, rows), sites_df(spark), spark.createDataFrame([], "region string, date date, name string"))
    assert sorted((r.date.day, r.time) for r in out.collect()) == [(1, ts("2022-06-01 07:45:00")), (2, ts("2022-06-02 00:55:00")), (2, ts("2022-06-02 01:15:00"))]


def test_archive_replaces_delivered_days_and_scans_only_the_window(spark, tmp_path):
    path = f"file://{tmp_path}/archive"
    rows = [forecast(1, f"2022-06-0{d} 06:45:00", lead) for d in (1, 2, 3) for lead in (10, 15)]
    archive.archive(forecasts_df(spark, rows + rows[:1]), path)
    archive.archive(forecasts_df(spark, rows + rows[:1]), path)
    assert archive.read_archive(spark, path).count() == 7
    archive.archive(forecasts_df(spark, rows[2:3]), path)  # delivered again with fewer rows
    assert Counter(r.time.day for r in archive.read_archive(spark, path).collect()) == {1: 3, 2: 1, 3: 2}
    window = fc.scan_forecasts(archive.read_archive(spark, path), "2022-06-02 00:00:00", "2022-06-03 00:00:00")
    assert window.count() == 1
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(issue_date" in plan and "issue_date#" in plan.split("PartitionFilters")[1].split("]")[0]


def test_backfill_leaves_out_withdrawn_forecasts(spark, tmp_path):
    days = spark.createDataFrame([(1, dt.date(2022, 6, 1)), (1, dt.date(2022, 6, 2))], "site_id long, date date")
    holidays = spark.createDataFrame([], "region string, date date, name string")

    def run(rows, wanted=days):
        found = fc.backfill_forecasts(wanted, forecasts_df(spark, rows), sites_df(spark), holidays)
        return replace_partitions(found, f"file://{tmp_path}/runs", "date", ("site_id", "time"), wanted)

    rows = [forecast(1, f"2022-06-0{d} 06:45:00", 60) for d in (1, 2)]
    assert run(rows[:0], days.limit(0)).count() == 0  # no labelled day yet
    assert run(rows).count() == 2
    assert [r.date.day for r in run(rows[:1]).collect()] == [1]
    assert run(rows, days.where("day(date) = 2")).count() == 2  # the other day stays


def test_extract_replaces_vanished_days(spark, tmp_path):
    from solarspark.plans.storage import write_days
    rows = rd.resample_readings(readings_df(spark, [reading(f"2022-06-0{d} 12:00:00", 10, 1.0, 1.0) for d in (1, 2)])).withColumn("day", F.to_date("time"))
    path = f"file://{tmp_path}/extract"
    assert write_days(rows, path, "day", ("site_id", "time")).count() == 2
    assert [r.day.day for r in write_days(rows.where("day(day) = 2"), path, "day", ("site_id", "time")).collect()] == [2]
    assert write_days(rows.limit(0), path, "day", ("site_id", "time")).count() == 0


def test_accepted_and_rejected_readings_are_all_readings(spark, sf001, tmp_path):
    from solarspark.sources import tables
    rows = tables.readings(spark, sf001)
    accepted, rejected = fleet.split_readings(rows, tables.sites(spark, sf001), f"file://{tmp_path}/q")
    assert rejected.columns == [*rows.columns, "reasons"]
    a, b = spark_rows(accepted.unionByName(rejected.drop("reasons"))), spark_rows(rows)
    assert a == b, diff(a, b)


def test_reasons_of_made_up_readings(spark):
    good = reading("2022-06-01 12:00:00", 10, 2.0, 2.0)
    rows = [good, reading("2022-06-01 12:00:00", 10, 3.0, 2.5), reading("2022-06-01 12:00:00", 10, float("nan"), 9.0, site_id=7),
            good[:2] + ("2022-06-01 12:00:01+10:00",) + good[3:], good[:2] + ("noon",) + good[3:], good[:2] + (None,) + good[3:],
            reading("2022-06-01 02:00:00", 10, -0.1, -0.1, None, None)]
    got = [r.reasons for r in monitoring.rejection_reasons(readings_df(spark, rows).coalesce(1), sites_df(spark)).collect()]
    assert got == [[], ["above_capacity"], ["unknown_site", "missing_output"], ["clock"], ["clock"], ["clock"], []]


def test_gaps_cross_days_and_stay_open(spark):
    times = ["2022-06-01 23:50:00", "2022-06-01 23:55:00", "2022-06-02 00:04:59", "2022-06-02 00:20:00", "2022-06-05 03:00:00"]
    rows = [reading(t, 0, None, None) for t in times + times[:1]] + [reading("2022-06-05 02:00:00", 0, 1.0, 1.0, site_id=2), reading("2022-06-05 03:30:00", 0, 1.0, 1.0, site_id=3)]
    got = sorted(map(tuple, monitoring.reporting_gaps(readings_df(spark, rows), sites_df(spark)).collect()))
    assert got == [(1, ts(times[2]), ts(times[3]), 15 + 1 / 60), (1, ts(times[3]), ts(times[4]), 4480.0), (1, ts(times[4]), None, 30.0), (2, ts("2022-06-05 02:00:00"), None, 90.0)]
    assert monitoring.reporting_gaps(readings_df(spark, []), sites_df(spark)).collect() == []


def test_scaling_readings_leaves_correlation(spark, sf001):
    from solarspark.sources import tables
    cur, f, s = rd.current_readings(tables.readings(spark, sf001)), tables.forecasts(spark, sf001), tables.sites(spark, sf001)
    scaled = cur.withColumns({c: F.col(c) * 4 for c in ("pv_1", "pv_2")})
    one, four = ({(r.site_id, r.date): r.correlation for r in monitoring.forecast_skill(x, f, s).collect()} for x in (cur, scaled))
    assert one.keys() == four.keys() and any(one.values())
    assert all((one[k] is None) == (four[k] is None) and abs((one[k] or 0) - (four[k] or 0)) < 1e-9 for k in one)


def test_summer_spans_the_new_year_and_nothing_shifts(spark):
    rows = [reading(f"{d} 12:00:00", 10, 1.0, 1.0) for d in ("2022-12-01", "2022-12-03", "2023-01-02", "2023-03-01", "2023-03-02")]
    temps = [(1, 2022, 12, [20.0, 99.0, 30.0]), (1, 2023, 1, [99.0, 40.0]), (1, 2023, 3, [None, float("nan")] + [9.0] * 40)]
    out = labels.label_by_dated_temperature(rd.current_readings(readings_df(spark, rows)), spark.createDataFrame(temps, MONTHLY_TEMPS_SCHEMA))
    got = sorted((r.date.isoformat(), r.temperature, r.season_mean, r.pv_labeled) for r in out.collect())
    assert got == [("2022-12-01", 20.0, 30.0, "0"), ("2022-12-03", 30.0, 30.0, "1"), ("2023-01-02", 40.0, 30.0, "1"),
                   ("2023-03-01", None, None, "0"), ("2023-03-02", None, None, "0")]


def test_label_revisions_equal_a_run_for_each_day(spark, odd):
    """Every nightly run is repeated here on the rows that it had."""
    from solarspark.sources import tables
    site = tables.readings(spark, odd).where("pv_1 IS NOT NULL").groupBy("site_id").count().orderBy("count").tail(3)[0].site_id
    rows = tables.readings(spark, odd).where(F.col("site_id") == site).persist()
    final = {r.date: r for r in labels.label_by_peak_fraction(rd.current_readings(rows)).collect()}
    got = {r.date: r for r in labels.label_revisions(rows).collect()}
    assert {d: (r.final_mean, r.final_label) for d, r in got.items() if r.final_label} == {d: (r.mean_mid_day, r.pv_labeled) for d, r in final.items()}
    for day in random.Random(1).sample(sorted(got), 6):
        then = rows.where(F.col("received_at") < F.lit(f"{day + dt.timedelta(days=1)} 07:00:00").cast("timestamp_ntz"))
        first = {r.date: r for r in labels.label_by_peak_fraction(rd.current_readings(then)).collect()}.get(day)
        assert (got[day].first_mean, got[day].first_label) == ((first.mean_mid_day, first.pv_labeled) if first else (None, None))
        assert got[day].changed == (got[day].first_label is None or got[day].first_label != got[day].final_label)
    rows.unpersist()


def test_site_models_are_optimal_and_independent(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(120, 3)) * [1, 5, 0] + [0, 2, 7]
    rows = [(1 + i % 2, float((v[0] + rng.normal() > 0) if i % 2 else 1), *map(float, v)) for i, v in enumerate(x)]
    df = spark.createDataFrame(rows, "site_id long, labeled_target double, a double, b double, c double")
    got = {(r.site_id, r.feature): r for r in models.fit_sites(df, ["a", "b", "c"]).collect()}
    assert len(got) == 8 and all(got[1, f].coefficient is None for f in ("a", "b", "c", models.INTERCEPT))
    mine = np.array([r[1:] for r in rows if r[0] == 2])
    z = np.hstack([(mine[:, 1:3] - mine[:, 1:3].mean(0)) / mine[:, 1:3].std(0), np.ones((60, 1))])
    w = np.array([got[2, f].coefficient for f in ("a", "b", models.INTERCEPT)])
    slope = z.T @ (1 / (1 + np.exp(-z @ w)) - mine[:, 0]) + w * [1, 1, 0]
    assert np.abs(slope).max() < 1e-9 and got[2, "c"].coefficient == 0.0 and got[2, "c"].sd == 0.0
    alone = {r.feature: r.coefficient for r in models.fit_sites(df.where("site_id = 2"), ["a", "b", "c"]).collect()}
    assert alone == {f: got[2, f].coefficient for f in alone}


def test_unlabelled_days_keep_rows_without_features(spark, sf001):
    out = fleet.score_unlabelled_days(spark, sf001).persist()
    lab = jobs.label_by_peak_fraction(spark, sf001)
    days = jobs.daily_weather_features(spark, sf001).join(lab, ["site_id", "date"], "left_anti")
    assert out.count() == days.count() and out.join(lab, ["site_id", "date"]).count() == 0
    assert out.where("(probability IS NULL) <> (prediction IS NULL) OR (probability > 0.5001 AND prediction = 0)").count() == 0
    out.unpersist()
    stored = models.model_frame(spark, models.LinearModel(("x", "y"), (2.0, 0.0), 1.0), {"x": (1.0, 0.5), "y": (3.0, 0.0)})
    rows = spark.createDataFrame([(1, 1, 1.0, 3.0), (1, 2, None, 3.0), (1, 3, 0.0, float("nan")), (1, 4, 0.0, 8.0)], "site_id int, date int, x double, y double")
    got = [(r.prediction, r.probability and round(r.probability, 6)) for r in models.score(stored, rows.coalesce(1)).collect()]
    assert got == [(1.0, 0.731059), (None, None), (None, None), (0.0, 0.047426)]


def test_csv_keeps_fractions_of_a_second(spark, tmp_path):
    rows = readings_df(spark, [reading("2022-06-01 12:00:00", 10, 1.0, 1.0, received=ts("2022-06-01 08:04:05.250")), reading("2022-06-01 12:05:00", 10, 1.0, None)])
    csvio.write_csv(rows, f"file://{tmp_path}/csv")
    assert spark_rows(csvio.read_readings_csv(spark, f"file://{tmp_path}/csv", index_column=False)) == spark_rows(rows)


def test_prepared_readings_of_made_up_rows(spark):
    rows = [reading("2022-06-05 12:00:00", 10, 1.5, 2.0), reading("2022-06-06 01:00:00", 10, 0.0, 0.0, None), reading("2022-06-06 02:00:00", 10, None, 1.0),
            reading("2022-06-06 12:00:00", 10, 1.0, 1.0, site_id=9)]
    got = sorted(tuple(r)[2:] + (r.site_id,) for r in rd.prepare_readings(readings_df(spark, rows), sites_df(spark)).collect())
    assert got == [(ts("2022-06-05 12:00:00"), 3.5, 6, True, 1), (ts("2022-06-06 01:00:00"), 0.0, 6, False, 1), (ts("2022-06-06 12:00:00"), 2.0, 0, None, 9)]


def test_compared_predictions_are_the_latest_days(spark, sf001):
    out = jobs.compare_predictions(spark, sf001).collect()
    split = {(r.site_id, r.date): r.labeled_target for r in jobs.chronological_split(spark, sf001).where("split = 'test'").collect()}
    assert {(r.site_id, r.date): r.actuals for r in out} == split and {r.predictions for r in out} <= {0.0, 1.0}


def test_correlations_read_the_table_once(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(200, 4)) + [0, 1e6, 3, 0]
    x[:, 2], x[::7, 3] = 3.0, np.nan
    df = spark.createDataFrame(x.tolist(), "a double, b double, c double, d double").repartition(5)
    out = evaluation.correlation_matrix(df, ["a", "b", "c", "d"])
    assert out._jdf.queryExecution().executedPlan().toString().count("MapInPandas") == 1
    got = {(r.col_a, r.col_b): r.corr for r in out.collect()}
    seen = ~np.isnan(x[:, 3])
    assert got["a", "c"] is None and got["c", "c"] is None and got["b", "b"] == 1.0
    assert abs(got["d", "b"] - np.corrcoef(x[seen, 3], x[seen, 1])[0, 1]) < 1e-6 and abs(got["a", "b"] - np.corrcoef(x[:, 0], x[:, 1])[0, 1]) < 1e-6
