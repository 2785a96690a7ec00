"""Physical plans: one exchange for daily weather, pushed filters, pruned columns, no Python UDF,
no nested-loop join."""

from solarspark.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_weather_features_has_one_exchange(spark, sf001):
    p = plan(jobs.daily_weather_features(spark, sf001))
    assert p.count("Exchange hashpartitioning") == 1
    assert "PushedFilters: [IsNotNull(forecasttimeoffset)" in p


def test_labels_push_time_bounds_and_use_no_python(spark, sf001):
    p = plan(jobs.label_by_peak_fraction(spark, sf001))
    assert "GreaterThanOrEqual(time" in p and "LessThan(time" in p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_backfill_is_an_equi_join(spark, sf001):
    from solarspark.operators import forecasts as fc, labels, readings as rd
    from solarspark.sources import tables
    days = labels.distinct_days(labels.label_by_peak_fraction(rd.current_readings(tables.readings(spark, sf001))))
    df = fc.backfill_forecasts(days, tables.forecasts(spark, sf001), tables.sites(spark, sf001),
                               tables.holidays(spark, sf001))
    p = plan(df)
    assert "NestedLoopJoin" not in p and "CartesianProduct" not in p


def test_projection_reaches_the_scan(spark, sf001):
    p = plan(jobs.select_pv_channels(spark, sf001))
    assert "ReadSchema: struct<site_id:bigint,time:timestamp_ntz,pv_1:double,pv_2:double>" in p


def test_forecast_window_is_pushed(spark, sf001):
    p = plan(jobs.scan_forecasts(spark, sf001))
    assert "GreaterThanOrEqual(time,2022-12-01T00:00)" in p and "LessThan(time,2023-03-01T00:00)" in p


def test_dimension_broadcast_only_within_bound(spark):
    from solarspark.operators.dimensions import bounded_broadcast
    dim = spark.range(1000).selectExpr("id AS site_id", "'Australia/Perth' AS tz")
    facts = spark.range(100000).selectExpr("id % 1000 AS site_id")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # leave the choice to the check
    try:
        small = plan(facts.join(bounded_broadcast(dim), "site_id"))
        large = plan(facts.join(bounded_broadcast(dim, max_bytes=1000), "site_id"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "BroadcastHashJoin" in small
    assert "SortMergeJoin" in large or "ShuffledHashJoin" in large


def test_current_readings_are_dealt_out_once(spark, sf001):
    from solarspark.operators import readings as rd
    from solarspark.sources import tables
    rows = rd.current_readings(tables.readings(spark, sf001).repartitionByRange(*rd.KEYS)).sortWithinPartitions(*rd.KEYS)
    assert plan(rows).count("Exchange") == 1


def test_merged_tables_and_labels_read_stored_rows(spark, sf001):
    assert "solar_forecasts" not in plan(jobs.merge_daily_tables(spark, sf001))
    assert "pv_readings" not in plan(jobs.threshold_label(spark, sf001))
    assert plan(jobs.label_coverage(spark, sf001)).count("pv_readings.parquet") == 1
