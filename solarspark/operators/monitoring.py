"""Watching the fleet: rejected readings, reporting gaps and what they hide, forecasts against output, faults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarspark.functions import timefns as tf
from solarspark.operators.dimensions import bounded_broadcast, normalized_region, site_dimension
from solarspark.operators.forecasts import in_issue_window, valid_time
from solarspark.operators.intervals import join_windows
from solarspark.operators.readings import bucket_start, complete_totals
from solarspark.operators.weather import day_ahead_rows

#: A site's reporting interval where none is known, and the time that one forecast covers.
USUAL_INTERVAL_MIN = 5
FORECAST_MIN = 5
#: Irradiance at which installed capacity is rated, W/m².
RATED_GHI = 1000.0
CHANNELS = ("pv_1", "pv_2", "pv_3_nc")


def positive(capacity: str) -> Column:
    """The capacity where it is a positive finite number, else NULL."""
    c = F.col(capacity)
    return F.when((c > 0) & (c < float("inf")), c)  # NaN is above infinity


def rejection_reasons(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Every raw reading as it stands, with the list of ``reasons`` to reject it; usable rows have an empty one.

    In this order: ``unknown_site``; ``clock``, if the offset text is unreadable or a second or more away from the
    instant; ``missing_output``; ``above_capacity``, if both channels together exceed the site's capacity.
    """
    dim = site_dimension(sites, ("capacity_kw",)).withColumn("_known", F.lit(True))
    apart = F.abs(tf.seconds_between("time", tf.utc_from_offset_text("dates")))
    present = tf.is_present("pv_1") & tf.is_present("pv_2")
    reasons = {"unknown_site": F.col("_known").isNull(), "clock": apart.isNull() | (apart >= 1), "missing_output": ~present,
               "above_capacity": present & (F.col("pv_1") + F.col("pv_2") > F.col("capacity_kw"))}
    listed = F.array_compact(F.array(*[F.when(when, F.lit(name)) for name, when in reasons.items()]))
    return readings.join(dim, "site_id", "left").select(*readings.columns, listed.alias("reasons"))


def reporting_gaps(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Every stretch of two intervals or more between readings of a site that follow each other.

    A site that went silent has an open gap up to the latest reading of all sites (``first_after`` is NULL).
    Readings are compared within a site's UTC day; across days, only each day's first and last reading
    are, so a site with very many readings spreads over its days. Repeated rows and revisions change nothing.
    """
    day = F.col("time").cast("date").alias("day")
    rows = readings.select("site_id", day, "time")
    before = F.lag("time").over(Window.partitionBy("site_id", "day").orderBy("time"))
    within = rows.select("site_id", before.alias("last_before"), F.col("time").alias("first_after")).where("last_before < first_after")
    days = rows.groupBy("site_id", "day").agg(F.min("time").alias("first"), F.max("time").alias("last"))
    following = F.lead("first").over(Window.partitionBy("site_id").orderBy("day"))
    across = days.select("site_id", F.col("last").alias("last_before"), following.alias("first_after"))

    latest = readings.agg(F.max("time").alias("time")).first()["time"]
    end = F.coalesce("first_after", F.lit(None if latest is None else str(latest)).cast("timestamp_ntz"))
    step = F.when(F.col("interval_min") > 0, F.col("interval_min")).otherwise(USUAL_INTERVAL_MIN)
    return (within.unionByName(across).withColumn("minutes", tf.seconds_between("last_before", end) / 60)
            .join(site_dimension(sites, ("interval_min",)), "site_id", "left").where(F.col("minutes") >= 2 * step)
            .select("site_id", "last_before", "first_after", "minutes"))


def outage_energy(gaps: DataFrame, forecasts: DataFrame, sites: DataFrame, hours: int = 24) -> DataFrame:
    """What a site could have produced in each of its reporting gaps, from the day-ahead irradiance valid then.

    A forecast covers the five minutes from its valid time on and belongs to every gap that it overlaps.
    """
    run = in_issue_window(forecasts, hours).select("site_id", valid_time().alias("valid"), tf.nan_to_null("ghi").alias("ghi")).where("ghi IS NOT NULL")
    # Forecasts that begin up to five minutes before the gap reach into it; gaps end ``minutes`` after their start.
    start = F.timestamp_add("MICROSECOND", F.lit(1 - FORECAST_MIN * 60_000_000), F.col("last_before"))
    end = F.timestamp_add("MICROSECOND", F.round(F.col("minutes") * 60_000_000).cast("long"), F.col("last_before"))
    windows = gaps.select("site_id", "last_before", start.alias("start"), end.alias("end"))
    found = (join_windows(windows, run, "start", "end", "valid").groupBy("site_id", "last_before")
             .agg(F.count("ghi").alias("forecasts"), F.avg("ghi").alias("mean_ghi")))
    energy = F.col("mean_ghi") / RATED_GHI * positive("capacity_kw") * F.col("minutes") / 60
    return (gaps.join(found, ["site_id", "last_before"], "left").join(site_dimension(sites, ("capacity_kw",)), "site_id", "left")
            .select("site_id", "last_before", "first_after", "minutes", F.coalesce("forecasts", F.lit(0)).alias("forecasts"),
                    "mean_ghi", energy.alias("expected_kwh")))


def forecast_skill(current: DataFrame, forecasts: DataFrame, sites: DataFrame, minutes: int = 5) -> DataFrame:
    """Per site and UTC day, how day-ahead irradiance agrees with measured output.

    Both sides are first reduced to means of ``minutes``-long buckets, so only buckets are joined. ``correlation``
    is NULL when either side is constant; the errors compare irradiance and output as shares of their rated
    values and are NULL without a positive capacity.
    """
    def buckets(rows: DataFrame, time: str, value: str) -> DataFrame:
        return rows.groupBy("site_id", bucket_start(time, minutes).alias("bucket")).agg(F.avg(value).alias(value)).where(F.col(value).isNotNull())

    pairs = (buckets(day_ahead_rows(forecasts), "t", "ghi").join(buckets(complete_totals(current), "time", "pv_all"), ["site_id", "bucket"])
             .join(site_dimension(sites, ("capacity_kw",)), "site_id", "left"))
    capacity = F.when((F.col("capacity_kw") > 0) & ~F.isnan("capacity_kw"), F.col("capacity_kw"))
    error = F.col("ghi") / RATED_GHI - F.col("pv_all") / capacity
    # corr() itself divides by zero where a side is constant.
    correlation = F.try_divide(F.covar_pop("ghi", "pv_all"), F.stddev_pop("ghi") * F.stddev_pop("pv_all"))
    varies = (F.min("ghi") < F.max("ghi")) & (F.min("pv_all") < F.max("pv_all"))
    return pairs.groupBy("site_id", F.col("bucket").cast("date").alias("date")).agg(
        F.count(F.lit(1)).alias("pairs"), F.when(varies, correlation).alias("correlation"),
        F.avg(error).alias("mean_error"), F.avg(F.abs(error)).alias("mean_abs_error"))


def compare_with_region(labels: DataFrame, sites: DataFrame) -> DataFrame:
    """Each labelled day's midday output per installed kW against the median of its region on that day.

    A ratio far below 1 on a day when the region did well points to a fault, not to weather.
    """
    dim = site_dimension(sites, ("region", "capacity_kw"))
    days = (labels.join(dim, "site_id", "left")
            .select("site_id", "date", "pv_labeled", normalized_region().alias("region"), (F.col("mean_mid_day") / positive("capacity_kw")).alias("midday_yield")))
    groups = (days.where("midday_yield IS NOT NULL").groupBy("date", "region")
              .agg(F.count(F.lit(1)).alias("sites"), F.median("midday_yield").alias("region_median")))
    known = F.col("midday_yield").isNotNull()
    return (days.join(groups, ["date", "region"], "left")
            .select("site_id", "date", "pv_labeled", "region", "midday_yield", F.when(known, F.col("sites")).alias("sites"),
                    F.when(known, F.col("region_median")).alias("region_median"),
                    F.when(known & (F.col("region_median") > 0), F.col("midday_yield") / F.col("region_median")).alias("ratio")))


def audit_channels(current: DataFrame, sites: DataFrame) -> DataFrame:
    """Each channel's measured output against the inverters that the site's configuration lists for it.

    Shows channels that are listed and dead, that measure without an inverter, or that exceed their rating. Text that
    isn't such a configuration lists no inverters.
    """
    listed = F.from_json("config_json", "inverters array<struct<channel:string,rated_kw:double>>")["inverters"]
    named = (sites.select("site_id", F.explode(listed).alias("i")).where("i.channel IS NOT NULL").groupBy("site_id", F.col("i.channel").alias("channel"))
             .agg(F.count(F.lit(1)).alias("inverters"), F.sum(F.coalesce("i.rated_kw", F.lit(0.0))).alias("rated_kw")))
    measured = sites.select("site_id", F.explode(F.array(*map(F.lit, CHANNELS))).alias("channel"))
    rated = (measured.join(named, ["site_id", "channel"], "full")
             .select("site_id", "channel", F.coalesce("inverters", F.lit(0)).alias("inverters"), F.coalesce("rated_kw", F.lit(0.0)).alias("rated_kw")))
    wide = rated.groupBy("site_id").agg(*[F.max(F.when(F.col("channel") == c, F.col("rated_kw"))).alias(f"{c}_rated") for c in CHANNELS])
    values = current.join(bounded_broadcast(wide), "site_id")
    sums = []
    for c in CHANNELS:
        v = tf.nan_to_null(c)
        sums.append(F.struct(F.lit(c).alias("channel"), F.count(v).alias("readings"), F.max(v).alias("peak_kw"),
                             F.count(F.when(v > F.col(f"{c}_rated"), 1)).alias("above_rating")))
    found = values.groupBy("site_id").agg(F.array(*sums).alias("c")).select("site_id", F.inline("c"))
    return (rated.join(found, ["site_id", "channel"], "left")
            .select("site_id", "channel", "inverters", "rated_kw", F.coalesce("readings", F.lit(0)).alias("readings"), "peak_kw",
                    F.coalesce("above_rating", F.lit(0)).alias("above_rating")))
