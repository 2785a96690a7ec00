"""Hold-out reports, feature correlations and prediction listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def classification_report(pred: DataFrame, label: str = "labeled_target", prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted averages.

    One aggregate gives the four cells of the confusion matrix; the five report rows are
    Column arithmetic over that single row.  A metric with a zero denominator is 0.
    """
    a = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    cells = pred.agg(
        F.count(F.when((a == 1) & (p == 1), 1)).alias("tp1"), F.count(F.when(p == 1, 1)).alias("pp1"),
        F.count(F.when(a == 1, 1)).alias("ap1"), F.count(F.when((a == 0) & (p == 0), 1)).alias("tp0"),
        F.count(F.when(p == 0, 1)).alias("pp0"), F.count(F.when(a == 0, 1)).alias("ap0"),
        F.count(F.lit(1)).alias("n"))

    def ratio(x, y):
        return F.when(F.col(y) > 0, F.col(x) / F.col(y)).otherwise(F.lit(0.0))

    def f1(pr, rc):
        return F.when((pr + rc) > 0, 2 * pr * rc / (pr + rc)).otherwise(F.lit(0.0))

    m = cells.select(
        "*", ratio("tp0", "pp0").alias("p0"), ratio("tp0", "ap0").alias("r0"),
        ratio("tp1", "pp1").alias("p1"), ratio("tp1", "ap1").alias("r1"))
    m = m.select("*", f1(F.col("p0"), F.col("r0")).alias("f0"), f1(F.col("p1"), F.col("r1")).alias("f1"),
                 F.when(F.col("n") > 0, (F.col("tp0") + F.col("tp1")) / F.col("n")).otherwise(0.0).alias("acc"))

    def wavg(x0, x1):
        return F.when(F.col("n") > 0, (F.col(x0) * F.col("ap0") + F.col(x1) * F.col("ap1")) / F.col("n")).otherwise(0.0)

    null = F.lit(None).cast("double")
    rows = [
        (F.lit("0"), F.col("p0"), F.col("r0"), F.col("f0"), F.col("ap0")),
        (F.lit("1"), F.col("p1"), F.col("r1"), F.col("f1"), F.col("ap1")),
        (F.lit("accuracy"), null, null, F.col("acc"), F.col("n")),
        (F.lit("macro avg"), (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
         (F.col("f0") + F.col("f1")) / 2, F.col("n")),
        (F.lit("weighted avg"), wavg("p0", "p1"), wavg("r0", "r1"), wavg("f0", "f1"), F.col("n")),
    ]
    structs = [F.struct(l.alias("label"), pr.cast("double").alias("precision"), rc.cast("double").alias("recall"),
                        f.cast("double").alias("f1"), s.cast("long").alias("support")) for l, pr, rc, f, s in rows]
    return m.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def _pair_moments(columns: Sequence[str]):
    """A mapInPandas function giving, per partition, pairwise-complete sums for every column pair.

    With M the presence mask and X the values (shifted by ``shift``, absent as 0), the sums are
    MᵀM, XᵀM, (X²)ᵀM and XᵀX: four k×k matrices per partition, however many rows it holds.
    """
    import numpy as np
    import pandas as pd

    k = len(columns)

    def run(batches, shift):
        acc = [np.zeros((k, k)) for _ in range(4)]
        for pdf in batches:
            x = pdf[list(columns)].to_numpy(dtype="float64", na_value=np.nan)
            mask = ~np.isnan(x)
            v = np.where(mask, x - shift, 0.0)
            m = mask.astype("float64")
            acc[0] += m.T @ m
            acc[1] += v.T @ m
            acc[2] += (v * v).T @ m
            acc[3] += v.T @ v
        idx = np.arange(k * k)
        # For the pair (a, b), sa holds Σa over the rows where b is present, and sb holds Σb where a is.
        yield pd.DataFrame({"a": idx // k, "b": idx % k, "n": acc[0].ravel(), "sa": acc[1].ravel(), "sb": acc[1].T.ravel(),
                            "saa": acc[2].ravel(), "sbb": acc[2].T.ravel(), "sab": acc[3].ravel()})

    return run


def correlation_matrix(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair over the rows where both are present.

    One pass: each partition reduces its rows to k×k sums with NumPy, and Spark adds them per pair.
    Values are shifted by those of any one row first, so a constant column has no spread
    and its correlations are NULL, as are pairs with fewer than two rows.
    """
    import numpy as np

    cols = list(columns)
    data = table.select(*[F.col(c).cast("double").alias(c) for c in cols])
    data = data.select(*[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) for c in cols])
    one = data.first()
    shift = np.array([0.0 if one is None or one[c] is None else one[c] for c in cols])
    fn = _pair_moments(cols)
    sums = ("n", "sa", "sb", "saa", "sbb", "sab")
    partial = data.mapInPandas(lambda it: fn(it, shift), "a int, b int, " + ", ".join(f"{c} double" for c in sums))
    j = partial.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in sums])
    n = F.col("n")
    cov = n * F.col("sab") - F.col("sa") * F.col("sb")
    va = n * F.col("saa") - F.col("sa") * F.col("sa")
    vb = n * F.col("sbb") - F.col("sb") * F.col("sb")
    eps = F.lit(1e-12)
    ok = (n >= 2) & (va > eps * n * F.col("saa")) & (vb > eps * n * F.col("sbb"))
    corr = F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(va * vb))))
    names = F.array(*[F.lit(c) for c in cols])
    return j.select(F.element_at(names, F.col("a") + 1).alias("col_a"), F.element_at(names, F.col("b") + 1).alias("col_b"),
                    F.when(F.col("a") == F.col("b"), F.when(ok, F.lit(1.0))).otherwise(corr).alias("corr"))


def correlations_with(table: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Correlation of each column with ``target`` over pairwise-complete rows, in one aggregate."""
    aggs = []
    for i, c in enumerate(columns):
        both = F.col(c).isNotNull() & ~F.isnan(c) & F.col(target).isNotNull() & ~F.isnan(target)
        x, y = F.when(both, F.col(c)), F.when(both, F.col(target))
        aggs += [F.covar_pop(x, y).alias(f"c{i}"), F.stddev_pop(x).alias(f"sx{i}"),
                 F.stddev_pop(y).alias(f"sy{i}"), F.count(x).alias(f"n{i}")]
    one = table.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("feature"),
                     F.when((F.col(f"n{i}") >= 2) & (F.col(f"sx{i}") > 0) & (F.col(f"sy{i}") > 0),
                            F.least(F.lit(1.0), F.greatest(F.lit(-1.0),
                                    F.col(f"c{i}") / (F.col(f"sx{i}") * F.col(f"sy{i}"))))).alias("corr"))
            for i, c in enumerate(columns)]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def top_correlated_features(table: DataFrame, columns: Sequence[str], target: str, k: int = 10) -> DataFrame:
    """The ``k`` columns most positively correlated with ``target``, NULLs excluded, ties by name."""
    from pyspark.sql import Window
    c = correlations_with(table, columns, target).where(F.col("corr").isNotNull())
    w = Window.orderBy(F.col("corr").desc(), F.col("feature").asc())
    # The window runs over one row per column (64 rows), not over data rows.
    return c.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select("rank", "feature", "corr")


def compare_predictions(pred: DataFrame) -> DataFrame:
    return pred.select("site_id", "date", F.col("labeled_target").alias("actuals"), F.col("prediction").alias("predictions"))


REPORT_SCHEMA = T.StructType([
    T.StructField("label", T.StringType()), T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()), T.StructField("f1", T.DoubleType()),
    T.StructField("support", T.LongType())])


def top_correlated_features_sql(table_sql: str, columns, target: str, k: int = 10) -> str:
    """DuckDB statement ranking columns by pairwise-complete correlation with ``target``."""
    parts = []
    for c in columns:
        x = f"CASE WHEN {target} IS NOT NULL THEN {c} END"
        y = f"CASE WHEN {c} IS NOT NULL THEN {target} END"
        parts.append(f"""SELECT '{c}' AS feature, CASE WHEN count({x}) >= 2 AND stddev_pop({x}) > 0 AND stddev_pop({y}) > 0
  THEN greatest(-1.0, least(1.0, covar_pop({x}, {y}) / (stddev_pop({x}) * stddev_pop({y})))) END AS corr FROM t""")
    body = "\nUNION ALL ".join(parts)
    return f"""
WITH t AS ({table_sql}), c AS ({body})
SELECT CAST(row_number() OVER (ORDER BY corr DESC, feature ASC) AS INTEGER) AS rank, feature, corr
FROM c WHERE corr IS NOT NULL QUALIFY rank <= {k}
"""
