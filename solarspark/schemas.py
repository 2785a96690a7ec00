"""Column lists and table schemas shared by the operators."""

from pyspark.sql import types as T

# The ten forecast measures in feature order, as named after formatting.
MEASURES = ["air_temp", "cloudOpacity", "dhi", "dni", "dni10", "dni90", "ebh", "ghi", "ghi10", "ghi90"]

# The same measures as the raw forecast feed names them.
RAW_MEASURES = ["air_temp", "cloud_opacity", "dhi", "dni", "dni10", "dni90", "ebh", "ghi", "ghi10", "ghi90"]

# Raw name -> formatted name.
MEASURE_RENAMES = {"cloud_opacity": "cloudOpacity"}

# Daily statistic struct columns: the statistic and whether it runs over window ("mid") rows only.
DAILY_STATS = [("mean", "avg", False), ("max", "max", False), ("min", "min", False),
               ("mean_mid", "avg", True), ("max_mid", "max", True), ("min_mid", "min", True)]

# Calendar parts averaged per day next to the measure means.
CALENDAR_MEANS = ["month", "hour", "doy", "sin_doy", "cos_doy"]

READINGS_SCHEMA = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("dates", T.StringType()),
    T.StructField("pv_1", T.DoubleType()),
    T.StructField("pv_2", T.DoubleType()),
    T.StructField("pv_3_nc", T.DoubleType()),
    T.StructField("load_kw", T.DoubleType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

SITES_SCHEMA = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("site_key", T.StringType()),
    T.StructField("tz", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("region", T.StringType()),
    T.StructField("postcode", T.StringType()),
    T.StructField("capacity_kw", T.DoubleType()),
    T.StructField("interval_min", T.IntegerType()),
    T.StructField("commissioned", T.DateType()),
    T.StructField("provider_site_id", T.StringType()),
    T.StructField("config_json", T.StringType()),
])

FORECASTS_SCHEMA = T.StructType(
    [T.StructField("site_id", T.LongType()),
     T.StructField("time", T.TimestampNTZType()),
     T.StructField("forecasttimeoffset", T.IntegerType()),
     T.StructField("postcode", T.StringType()),
     T.StructField("provider_site_id", T.StringType()),
     T.StructField("periodtype", T.StringType()),
     T.StructField("azimuth", T.DoubleType()),
     T.StructField("zenith", T.DoubleType())]
    + [T.StructField(m, T.DoubleType()) for m in RAW_MEASURES])

MONTHLY_TEMPS_SCHEMA = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month_no", T.IntegerType()),
    T.StructField("temps", T.ArrayType(T.DoubleType())),
])

HOLIDAYS_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("name", T.StringType()),
])

TABLE_SCHEMAS = {
    "pv_readings": READINGS_SCHEMA,
    "sites": SITES_SCHEMA,
    "solar_forecasts": FORECASTS_SCHEMA,
    "monthly_temps": MONTHLY_TEMPS_SCHEMA,
    "holidays": HOLIDAYS_SCHEMA,
}
