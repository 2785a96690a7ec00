"""DuckDB statements of what the fleet jobs return, over the raw tables as views."""

from solarspark.operators.forecasts import FORECAST_SQL
from solarspark.operators.labels import LABEL_BY_PEAK_FRACTION_SQL, _daily_pv_sql
from solarspark.operators.readings import CURRENT_READINGS_SQL, PARSE_TIMESTAMPS_SQL, PREPARED_SQL, RESAMPLE_READINGS_SQL
from solarspark.operators.weather import DAY_AHEAD_ROWS_SQL

ARCHIVE_FORECASTS_SQL = "SELECT *, CAST(time AS DATE) AS issue_date FROM solar_forecasts"

EXTRACT_SITE_READINGS_PARQUET_SQL = f"""
SELECT b.site_id, b.time, timezone(s.tz, timezone('UTC', b.time)) AS local_time, s.tz, s.lat, s.lon,
       b.pv_1, b.pv_2, b.pv_3_nc, b.load_kw, b.n_rows, CAST(b.time AS DATE) AS day
FROM ({RESAMPLE_READINGS_SQL}) b LEFT JOIN sites s ON b.site_id = s.site_id WHERE b.time >= TIMESTAMP '2022-02-12 00:00:00'"""

QUARANTINE_READINGS_SQL = f"""
SELECT * FROM (
  SELECT r.*, list_filter([
      CASE WHEN s.site_id IS NULL THEN 'unknown_site' END,
      CASE WHEN p.utc_time IS NULL OR abs(epoch(p.utc_time) - epoch(r.time)) >= 1 THEN 'clock' END,
      CASE WHEN r.pv_1 IS NULL OR isnan(r.pv_1) OR r.pv_2 IS NULL OR isnan(r.pv_2) THEN 'missing_output' END,
      CASE WHEN NOT isnan(r.pv_1) AND NOT isnan(r.pv_2) AND r.pv_1 + r.pv_2 > s.capacity_kw THEN 'above_capacity' END],
      lambda x: x IS NOT NULL) AS reasons
  FROM pv_readings r LEFT JOIN sites s ON r.site_id = s.site_id
  LEFT JOIN (SELECT DISTINCT r.time, r.dates, p.utc_time FROM pv_readings r
             JOIN ({PARSE_TIMESTAMPS_SQL.replace("SELECT site_id, time,", "SELECT dates, time,", 1)}) p ON r.dates = p.dates AND r.time = p.time) p
    ON r.dates IS NOT DISTINCT FROM p.dates AND r.time = p.time) q
WHERE len(reasons) > 0"""

REPORTING_GAPS_SQL = """
SELECT g.site_id, last_before, first_after, (epoch(coalesce(first_after, latest)) - epoch(last_before)) / 60 AS minutes
FROM (SELECT DISTINCT site_id, time AS last_before, lead(time) OVER (PARTITION BY site_id ORDER BY time) AS first_after,
             (SELECT max(time) FROM pv_readings) AS latest
      FROM (SELECT DISTINCT site_id, time FROM pv_readings) r) g
LEFT JOIN sites s ON g.site_id = s.site_id
WHERE epoch(coalesce(first_after, latest)) - epoch(last_before) >= 120 * CASE WHEN interval_min > 0 THEN interval_min ELSE 5 END"""

OUTAGE_ENERGY_SQL = f"""
SELECT g.site_id, g.last_before, g.first_after, g.minutes, count(f.ghi) AS forecasts, avg(f.ghi) AS mean_ghi,
       avg(f.ghi) / 1000 * any_value(CASE WHEN s.capacity_kw > 0 AND isfinite(s.capacity_kw) THEN s.capacity_kw END) * g.minutes / 60 AS expected_kwh
FROM ({REPORTING_GAPS_SQL}) g LEFT JOIN sites s ON g.site_id = s.site_id
LEFT JOIN ({FORECAST_SQL["fetch_forecasts"]}) f ON f.site_id = g.site_id AND f.ghi IS NOT NULL
  AND f.time + INTERVAL 5 MINUTE > g.last_before AND f.time < coalesce(g.first_after, (SELECT max(time) FROM pv_readings))
GROUP BY 1, 2, 3, 4"""

FORECAST_SKILL_SQL = f"""
WITH f AS (SELECT site_id, time_bucket(INTERVAL 5 MINUTE, t) AS b, avg(ghi) AS ghi FROM ({DAY_AHEAD_ROWS_SQL}) x GROUP BY 1, 2),
     r AS (SELECT site_id, time_bucket(INTERVAL 5 MINUTE, time) AS b, avg(pv_all) AS pv FROM ({PREPARED_SQL}) x GROUP BY 1, 2),
     p AS (SELECT f.site_id, CAST(f.b AS DATE) AS date, ghi, pv,
                  ghi / 1000 - pv / CASE WHEN capacity_kw > 0 AND NOT isnan(capacity_kw) THEN capacity_kw END AS e
           FROM f JOIN r ON f.site_id = r.site_id AND f.b = r.b LEFT JOIN sites s ON f.site_id = s.site_id WHERE ghi IS NOT NULL)
SELECT site_id, date, count(*) AS pairs,
       CASE WHEN min(ghi) < max(ghi) AND min(pv) < max(pv) THEN covar_pop(ghi, pv) / (stddev_pop(ghi) * stddev_pop(pv)) END AS correlation,
       avg(e) AS mean_error, avg(abs(e)) AS mean_abs_error
FROM p GROUP BY 1, 2"""

COMPARE_WITH_REGION_SQL = f"""
WITH d AS (SELECT l.site_id, l.date, l.pv_labeled, upper(trim(s.region)) AS region,
                  l.mean_mid_day / CASE WHEN s.capacity_kw > 0 AND isfinite(s.capacity_kw) THEN s.capacity_kw END AS midday_yield
           FROM ({LABEL_BY_PEAK_FRACTION_SQL}) l LEFT JOIN sites s ON l.site_id = s.site_id),
     g AS (SELECT date, region, count(*) AS sites, median(midday_yield) AS region_median FROM d WHERE midday_yield IS NOT NULL GROUP BY 1, 2)
SELECT d.*, CASE WHEN midday_yield IS NOT NULL THEN sites END AS sites, CASE WHEN midday_yield IS NOT NULL THEN region_median END AS region_median,
       CASE WHEN region_median > 0 THEN midday_yield / region_median END AS ratio
FROM d LEFT JOIN g ON d.date = g.date AND d.region = g.region"""

LABEL_BY_DATED_TEMPERATURE_SQL = f"""
WITH t AS (SELECT site_id, year, month_no, unnest(temps) AS temperature, generate_subscripts(temps, 1) AS n FROM monthly_temps),
     d AS (SELECT p.site_id, p.date, p.pv_all, CASE WHEN isnan(t.temperature) THEN NULL ELSE t.temperature END AS temperature,
                  CASE WHEN month(p.date) = 12 THEN year(p.date) + 1 ELSE year(p.date) END AS y, month(p.date) % 12 // 3 AS q
           FROM ({_daily_pv_sql(PREPARED_SQL, True)}) p
           LEFT JOIN t ON p.site_id = t.site_id AND year(p.date) = t.year AND month(p.date) = t.month_no AND day(p.date) = t.n)
SELECT site_id, date, pv_all, temperature, avg(temperature) OVER s AS season_mean,
       CASE WHEN temperature >= avg(temperature) OVER s THEN '1' ELSE '0' END AS pv_labeled
FROM d WINDOW s AS (PARTITION BY site_id, y, q)"""

AUDIT_CHANNELS_SQL = f"""
WITH i AS (SELECT site_id, unnest(from_json(CASE WHEN json_valid(config_json) THEN config_json::JSON -> 'inverters' END,
                                            '[{{"channel": "VARCHAR", "rated_kw": "DOUBLE"}}]')) AS i FROM sites),
     n AS (SELECT site_id, i.channel AS channel, count(*) AS inverters, sum(coalesce(i.rated_kw, 0)) AS rated_kw FROM i WHERE i.channel IS NOT NULL GROUP BY 1, 2),
     c AS (SELECT site_id, unnest(['pv_1', 'pv_2', 'pv_3_nc']) AS channel FROM sites UNION SELECT site_id, channel FROM n),
     v AS (SELECT site_id, unnest(['pv_1', 'pv_2', 'pv_3_nc']) AS channel, unnest([pv_1, pv_2, pv_3_nc]) AS kw FROM ({CURRENT_READINGS_SQL}) r)
SELECT c.site_id, c.channel, coalesce(any_value(n.inverters), 0) AS inverters, coalesce(any_value(n.rated_kw), 0.0) AS rated_kw,
       count(v.kw) AS readings, max(v.kw) AS peak_kw, count(CASE WHEN v.kw > coalesce(n.rated_kw, 0) THEN 1 END) AS above_rating
FROM c LEFT JOIN n ON c.site_id = n.site_id AND c.channel = n.channel
LEFT JOIN v ON c.site_id = v.site_id AND c.channel = v.channel AND v.kw IS NOT NULL AND NOT isnan(v.kw)
GROUP BY 1, 2"""

FLEET_SQL = {
    "archive_forecasts": ARCHIVE_FORECASTS_SQL,
    "extract_site_readings_parquet": EXTRACT_SITE_READINGS_PARQUET_SQL,
    "quarantine_readings": QUARANTINE_READINGS_SQL,
    "reporting_gaps": REPORTING_GAPS_SQL,
    "outage_energy": OUTAGE_ENERGY_SQL,
    "forecast_skill": FORECAST_SKILL_SQL,
    "compare_with_region": COMPARE_WITH_REGION_SQL,
    "label_by_dated_temperature": LABEL_BY_DATED_TEMPERATURE_SQL,
    "audit_channels": AUDIT_CHANNELS_SQL,
}
