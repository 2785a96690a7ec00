"""The training table: weather features joined with day labels, then features, scaling, splits.

Internally the 63 features travel as flat columns named measure_statistic (for example
``ghi_max_mid``); ``nest_features`` restores the struct layout of the daily tables.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solarspark.functions import timefns as tf
from solarspark.schemas import MEASURES

STAT_ORDER = ("mean", "max", "min", "mean_mid", "max_mid", "min_mid")
TRAINING_COLUMNS = ["site_id", "date", "mean", "sin_doy", "cos_doy", "max", "min", "mean_mid", "max_mid",
                    "min_mid", "mean_mid_day", "labeled_target"]


def feature_names(label_columns: Sequence[str] = ("mean_mid_day",)) -> list[str]:
    """Feature names in table order: ten means, the two seasonal terms, five more statistics of
    each measure, then the label-side columns."""
    names = [f"{m}_mean" for m in MEASURES] + ["sin_doy", "cos_doy"]
    for stat in STAT_ORDER[1:]:
        names += [f"{m}_{stat}" for m in MEASURES]
    return names + list(label_columns)


def flat_feature_columns(label_columns: Sequence[str] = ("mean_mid_day",)) -> list:
    """Columns reading each feature in place from a struct-laid table."""
    cols = [F.col(f"mean.{m}").alias(f"{m}_mean") for m in MEASURES] + [F.col("sin_doy"), F.col("cos_doy")]
    for stat in STAT_ORDER[1:]:
        cols += [F.col(f"{stat}.{m}").alias(f"{m}_{stat}") for m in MEASURES]
    return cols + [F.col(c) for c in label_columns]


def nest_features(flat: DataFrame, label_columns: Sequence[str] = ("mean_mid_day",),
                  keys=("site_id", "date", "labeled_target")) -> DataFrame:
    """Flat feature columns back into the struct layout of the training table."""
    structs = {s: F.struct(*[F.col(f"{m}_{s}").alias(m) for m in MEASURES]).alias(s) for s in STAT_ORDER}
    return flat.select(*keys, structs["mean"], "sin_doy", "cos_doy", *[structs[s] for s in STAT_ORDER[1:]],
                       *label_columns)


def join_weather_labels(weather: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner equi-join on (site_id, date); UTC weather days meet local label days as equals."""
    return weather.join(labels.select("site_id", "date", "mean_mid_day", "pv_labeled"), ["site_id", "date"], "inner")


def build_training_table(weather: DataFrame, labels: DataFrame,
                         label_columns: Sequence[str] = ("mean_mid_day",)) -> DataFrame:
    """Weather features and labels per site-day with ``labeled_target`` 1.0 or 0.0.

    ``month``, ``hour``, ``doy`` and ``pv_labeled`` are dropped.
    """
    lab = labels.select("site_id", "date", *label_columns, "pv_labeled")
    joined = weather.join(lab, ["site_id", "date"], "inner")
    return joined.select(*TRAINING_COLUMNS[:10], *label_columns,
                         F.col("pv_labeled").cast("double").alias("labeled_target"))


def flatten_training(table: DataFrame, label_columns: Sequence[str] = ("mean_mid_day",)) -> DataFrame:
    return table.select("site_id", "date", "labeled_target", *flat_feature_columns(label_columns))


def complete_rows(flat: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rows whose every feature is present (not NULL and not NaN); the rest are left out."""
    cond = F.lit(True)
    for n in names:
        cond = cond & tf.is_present(n)
    return flat.where(cond)


def assemble_features(flat: DataFrame, names: Sequence[str]) -> DataFrame:
    """Complete rows with their features gathered into one ordered array."""
    return complete_rows(flat, names).select(
        "site_id", "date", "labeled_target", F.array(*[F.col(n).cast("double") for n in names]).alias("features"))


def feature_moments(rows: DataFrame, names: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each feature: one aggregate, 2·k numbers back."""
    aggs = []
    for i, n in enumerate(names):
        aggs += [F.avg(n).alias(f"m{i}"), F.stddev_pop(n).alias(f"s{i}")]
    row = rows.agg(*aggs).first()
    return {n: (row[f"m{i}"], row[f"s{i}"]) for i, n in enumerate(names)}


def standardize(rows: DataFrame, names: Sequence[str], fit_rows: DataFrame | None = None) -> DataFrame:
    """(x − mean)/population sd, the moments taken over ``fit_rows`` (default: all rows).

    A feature constant over the fitted rows becomes 0.  The moments are 2·k scalars inlined as
    literals, so scaling is a narrow projection with no join.
    """
    moments = feature_moments(fit_rows if fit_rows is not None else rows, names)
    scaled = []
    for n in names:
        mean, sd = moments[n]
        if mean is None or sd is None or sd == 0.0 or math.isnan(sd):
            scaled.append(F.lit(0.0).alias(n))
        else:
            scaled.append(((F.col(n) - F.lit(mean)) / F.lit(sd)).alias(n))
    keep = [c for c in rows.columns if c not in names]
    return rows.select(*keep, *scaled)


def _hash_order(seed: int):
    return F.md5(F.concat_ws("|", F.lit(str(seed)), F.col("site_id").cast("string"), F.col("date").cast("string")))


def random_split(rows: DataFrame, test_frac: float = 0.25, seed: int = 42) -> DataFrame:
    """Exactly ceil(test_frac·n) of each site's n rows get split 'test', chosen by a seeded hash.

    The hash of (seed, site_id, date) makes the choice repeatable whatever the partitioning.
    A site's rows are its days, so the per-site window holds at most one row per day.
    """
    site = Window.partitionBy("site_id")
    ranked = rows.withColumn("_rank", F.row_number().over(site.orderBy(_hash_order(seed), "date"))) \
                 .withColumn("_n", F.count(F.lit(1)).over(site))
    n_test = F.ceil(F.col("_n") * F.lit(test_frac))
    return ranked.withColumn("split", F.when(F.col("_rank") <= n_test, "test").otherwise("train")).drop("_rank", "_n")


def chronological_split(rows: DataFrame, test_frac: float = 0.15) -> DataFrame:
    """Per site, the first floor(n·(1 − test_frac)) rows by date train and the rest test."""
    site = Window.partitionBy("site_id")
    ranked = rows.withColumn("_rank", F.row_number().over(site.orderBy("date"))) \
                 .withColumn("_n", F.count(F.lit(1)).over(site))
    n_train = F.floor(F.col("_n") * F.lit(1 - test_frac))
    return ranked.withColumn("split", F.when(F.col("_rank") <= n_train, "train").otherwise("test")).drop("_rank", "_n")


def class_counts(rows: DataFrame, label: str = "labeled_target") -> dict[float, int]:
    return {r[0]: r[1] for r in rows.groupBy(label).count().collect()}


def balanced_class_weights(rows: DataFrame, label: str = "labeled_target") -> DataFrame:
    """weight = n/(2·n_c) for a row of class c; two counts come back, weights are literals."""
    counts = class_counts(rows, label)
    n = sum(counts.values())
    k = 2  # also where only one class is present
    w = None
    for c, nc in counts.items():
        cond = F.col(label) == F.lit(c)
        w = F.when(cond, F.lit(n / (k * nc))) if w is None else w.when(cond, F.lit(n / (k * nc)))
    return rows.withColumn("weight", w if w is not None else F.lit(None).cast("double"))


def append_batches(*batches: DataFrame) -> DataFrame:
    """Union by column name, repeats kept; a column missing from a batch is NULL there."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


# DuckDB statements of the same results, for tests.
def _training_sqls():
    from solarspark.operators.labels import LABEL_BY_PEAK_FRACTION_SQL
    from solarspark.operators.weather import DAILY_WEATHER_FEATURES_SQL
    w, lab = DAILY_WEATHER_FEATURES_SQL, LABEL_BY_PEAK_FRACTION_SQL
    joined = f"""
SELECT w.*, l.mean_mid_day, l.pv_labeled FROM ({w}) w JOIN ({lab}) l ON w.site_id = l.site_id AND w.date = l.date"""
    table = f"""
SELECT site_id, date, mean, sin_doy, cos_doy, max, min, mean_mid, max_mid, min_mid, mean_mid_day,
       CAST(pv_labeled AS DOUBLE) AS labeled_target FROM ({joined}) j"""
    flat_cols = ", ".join(
        [f"mean.{m} AS {m}_mean" for m in MEASURES] + ["sin_doy", "cos_doy"]
        + [f"{s}.{m} AS {m}_{s}" for s in STAT_ORDER[1:] for m in MEASURES] + ["mean_mid_day"])
    names = feature_names()
    complete = " AND ".join(f"{n} IS NOT NULL AND NOT isnan({n})" for n in names)
    rows = f"SELECT site_id, date, labeled_target, {flat_cols} FROM ({table}) t"
    kept = f"SELECT * FROM ({rows}) r WHERE {complete}"
    return {
        "join_weather_labels": joined,
        "build_training_table": table,
        "assemble_features": f"SELECT site_id, date, labeled_target, [{', '.join(names)}] AS features FROM ({kept}) k",
        "chronological_split": f"""
SELECT site_id, date, labeled_target,
  CASE WHEN row_number() OVER (PARTITION BY site_id ORDER BY date)
            <= floor(count(*) OVER (PARTITION BY site_id) * 0.85) THEN 'train' ELSE 'test' END AS split
FROM ({kept}) k""",
        "balanced_class_weights": f"""
SELECT site_id, date, labeled_target,
  count(*) OVER () / (2.0 * count(*) OVER (PARTITION BY labeled_target)) AS weight FROM ({kept}) k""",
        "_complete_rows": kept,
        "_flat_table": rows,
    }


TRAINING_SQL = _training_sqls()


def _standardize_sql() -> str:
    names = feature_names()
    scaled = {n: (f"CASE WHEN stddev_pop({n}) OVER () = 0 THEN 0.0 "
                  f"ELSE ({n} - avg({n}) OVER ()) / stddev_pop({n}) OVER () END") for n in names}
    inner = ", ".join(f"{scaled[n]} AS {n}" for n in names)
    structs = {s: "{" + ", ".join(f"'{m}': {m}_{s}" for m in MEASURES) + "}" for s in STAT_ORDER}
    return f"""
SELECT site_id, date, labeled_target, {structs['mean']} AS mean, sin_doy, cos_doy,
  {', '.join(f"{structs[s]} AS {s}" for s in STAT_ORDER[1:])}, mean_mid_day
FROM (SELECT site_id, date, labeled_target, {inner} FROM ({TRAINING_SQL['_complete_rows']}) k) z
"""


STANDARDIZE_SQL = _standardize_sql()
TRAINING_SQL["standardize"] = STANDARDIZE_SQL
