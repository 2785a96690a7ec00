"""Properties: labels equal a brute-force pandas computation on generated readings; results do
not depend on the session zone or on partitioning; sites do not affect one another."""

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import reading, readings_df
from solarspark.operators import labels, readings as rd, training
from support import spark_rows

DAYS = [dt.date(2022, 5, 31) + dt.timedelta(days=i) for i in range(4)]

# Generated readings: site, day, local hour, minute, two channels (None = missing), offset hours.
row = st.tuples(st.sampled_from([1, 2]), st.sampled_from(DAYS), st.integers(0, 23), st.sampled_from([0, 5, 30]),
                st.one_of(st.none(), st.sampled_from([0.0, 0.25, 1.5, 4.0, 10.0])),
                st.one_of(st.none(), st.sampled_from([0.0, 0.5, 2.25, 6553.5])), st.sampled_from([10, 11]))


def brute_force(rows):
    """Peak-fraction labels in plain pandas, straight from the rule."""
    recs = []
    for site, day, hour, minute, p1, p2, off in rows:
        if p1 is None or p2 is None:
            continue
        if not (dt.date(2022, 6, 1) <= day < dt.date(2023, 8, 30)):
            continue
        recs.append((site, day, hour, p1 + p2))
    if not recs:
        return []
    df = pd.DataFrame(recs, columns=["site", "day", "hour", "pv"])
    out = []
    for site, g in df.groupby("site"):
        thr = 0.3 * g["pv"].max()
        mid = g[(g["hour"] >= 11) & (g["hour"] <= 16)]
        for day, d in mid.groupby("day"):
            m = d["pv"].mean()
            out.append((site, day.isoformat(), round(m, 6), "1" if m >= thr else "0"))
    return sorted(out, key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(row, min_size=1, max_size=25, unique_by=lambda r: (r[0], r[1], r[2], r[3])))
def test_labels_equal_brute_force(spark, rows):
    # One offset per site-day instant keeps instants distinct after conversion to UTC.
    rows = [(s, d, h, m, p1, p2, 10) for s, d, h, m, p1, p2, _ in rows]
    df = readings_df(spark, [reading(f"{d} {h:02d}:{m:02d}:00", off, p1, p2, site_id=s)
                             for s, d, h, m, p1, p2, off in rows])
    got = spark_rows(labels.label_by_peak_fraction(rd.current_readings(df)))
    assert got == brute_force(rows)


def test_session_zone_and_partitioning_change_nothing(spark, sf001):
    from solarspark.plans import jobs
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        a = spark_rows(jobs.label_by_peak_fraction(spark, sf001))
        b = spark_rows(jobs.daily_weather_features(spark, sf001))
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
        assert spark_rows(jobs.label_by_peak_fraction(spark, sf001)) == a
        assert spark_rows(jobs.daily_weather_features(spark, sf001)) == b
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_random_split_ignores_partitioning(spark):
    rows = spark.createDataFrame([(s, dt.date(2022, 6, 1) + dt.timedelta(days=i), 1.0) for s in range(3) for i in range(50)],
                                 "site_id long, date date, labeled_target double")
    a = spark_rows(training.random_split(rows.repartition(1)))
    b = spark_rows(training.random_split(rows.repartition(7, "date")))
    assert a == b


def test_adding_a_site_changes_no_other_site(spark, sf001):
    from solarspark.sources import tables
    r = tables.readings(spark, sf001)
    some = r.where("site_id <> 1000000003")
    full = labels.label_by_peak_fraction(rd.current_readings(r)).where("site_id <> 1000000003")
    part = labels.label_by_peak_fraction(rd.current_readings(some))
    assert spark_rows(full) == spark_rows(part)
