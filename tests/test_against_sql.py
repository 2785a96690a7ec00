"""Every query with a SQL statement of its result is compared, row for row, with DuckDB."""

import pytest

from solarspark.operators import readings as rd
from solarspark.operators.labels import LABEL_SQL
from solarspark.operators.reports import REPORT_SQL
from solarspark.operators.training import TRAINING_SQL
from solarspark.operators.weather import WEATHER_SQL
from solarspark.plans import jobs
from support import duck, same_rows

SQL = {
    "current_readings": rd.CURRENT_READINGS_SQL,
    "select_pv_channels": rd.SELECT_PV_CHANNELS_SQL,
    "drop_incomplete_readings": rd.DROP_INCOMPLETE_READINGS_SQL,
    "fill_missing": rd.FILL_MISSING_SQL,
    "total_pv": rd.TOTAL_PV_SQL,
    "filter_date_range": rd.FILTER_DATE_RANGE_SQL,
    "filter_midday": rd.FILTER_MIDDAY_SQL,
    "calendar_parts": rd.CALENDAR_PARTS_SQL,
    "day_of_week": rd.DAY_OF_WEEK_SQL,
    "parse_timestamps": rd.PARSE_TIMESTAMPS_SQL,
    "attach_site_config": rd.ATTACH_SITE_CONFIG_SQL,
    "resample_readings": rd.RESAMPLE_READINGS_SQL,
    "threshold_label": rd.THRESHOLD_LABEL_SQL,
    "write_csv": rd.CURRENT_READINGS_SQL,
    **{k: v for k, v in LABEL_SQL.items()},
    **{k: v for k, v in WEATHER_SQL.items()},
    **{k: v for k, v in TRAINING_SQL.items() if not k.startswith("_")},
    **jobs.JOB_SQL,
    **REPORT_SQL,
}

# Queries that write stored tables or run longer are checked at one scale only.
ONE_SCALE = {"write_csv", "current_readings", "backfill_forecasts", "daily_forecast_features", "extract_site_readings"}


@pytest.fixture(scope="module")
def cons(sf001, odd):
    return {"sf0.01": (sf001, duck(sf001)), "odd": (odd, duck(odd))}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, cons, scale, name):
    if scale == "odd" and name in ONE_SCALE:
        pytest.skip("checked at sf0.01")
    base, con = cons[scale]
    df = getattr(jobs, name)(spark, base)
    ok, why = same_rows(df, con, SQL[name])
    assert ok, why
