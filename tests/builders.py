"""Small hand-made tables for edge-case tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from solarspark.schemas import FORECASTS_SCHEMA, READINGS_SCHEMA, SITES_SCHEMA


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def reading(local: str, offset_h: int, pv_1, pv_2, pv_3_nc=0.0, load_kw=0.0, site_id=1, received=None):
    """One reading at a local wall clock with a whole-hour offset; time is the UTC instant."""
    wall = ts(local)
    utc = wall - dt.timedelta(hours=offset_h)
    sign = "+" if offset_h >= 0 else "-"
    text = f"{wall:%Y-%m-%d %H:%M:%S}{sign}{abs(offset_h):02d}:00"
    return (site_id, utc, text, pv_1, pv_2, pv_3_nc, load_kw, received or utc)


def readings_df(spark, rows):
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def forecast(site_id: int, issue: str, lead: int, ghi=1.0, **measures):
    values = {m: measures.get(m, 1.0) for m in ("air_temp", "cloud_opacity", "dhi", "dni", "dni10", "dni90", "ebh")}
    return (site_id, ts(issue), lead, "3000", "fc-1", "PT5M", 10.0, 20.0, values["air_temp"], values["cloud_opacity"],
            values["dhi"], values["dni"], values["dni10"], values["dni90"], values["ebh"], ghi,
            measures.get("ghi10", 1.0), measures.get("ghi90", 1.0))


def forecasts_df(spark, rows):
    return spark.createDataFrame(rows, FORECASTS_SCHEMA)


def sites_df(spark, rows=None):
    rows = rows or [(1, "k-1", "Australia/Melbourne", -37.81, 144.96, "VIC", "3000", 5.0, 5, None, "fc-1", "{}")]
    return spark.createDataFrame(rows, SITES_SCHEMA)
