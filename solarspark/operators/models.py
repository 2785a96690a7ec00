"""Logistic regression on the scaled training table.

The objective is C·Σ log(1 + exp(−y·(w·x + b))) + ½‖w‖² with the intercept unpenalised.  MLlib
minimises (1/n)·Σ loss + (λ/2)·‖w‖², so λ = 1/(C·n) gives the same optimum (with row weights,
n is the weight sum).  Standardisation inside MLlib is switched off: features arrive scaled.
The default solver is Newton's method over distributed sums of the gradient and Hessian, which
reaches the same optimum to machine precision in a few passes; MLlib's L-BFGS remains available.
The cross-validated elastic net takes Newton steps too.  Fits that don't converge are errors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class LinearModel:
    """A fitted binary linear model: one coefficient per named feature and an intercept."""
    features: tuple[str, ...]
    coefficients: tuple[float, ...]
    intercept: float

    def margin(self):
        m = F.lit(self.intercept)
        for n, w in zip(self.features, self.coefficients):
            m = m + F.lit(w) * F.col(n)
        return m


# Rows per partition when a fit pass reduces a partition to k×k sums: enough rows that the
# per-partition sums, not the rows, dominate what moves, few enough to keep tasks short.
ROWS_PER_FIT_PARTITION = 200_000


@contextmanager
def fit_input(rows: DataFrame, columns: Sequence[str], label: str) -> Iterator[tuple[DataFrame, int, int]]:
    """Cached ``columns`` of the rows in fuller partitions, with the numbers of rows and partitions.

    Every step of a fit rereads the rows; counting on the cached rows runs their lineage once.
    """
    held = rows.select(*columns).persist()
    try:
        n, _ = require_two_classes(held, label)
        have, want = held.rdd.getNumPartitions(), max(1, -(-n // ROWS_PER_FIT_PARTITION))
        yield (held.coalesce(want) if want < have else held), n, min(want, have)
    finally:
        held.unpersist()


# Up to this many partitions, a fit pass brings each partition's sums straight back and adds
# them on the driver (a bounded number of k×k blocks); beyond it, tasks add them in groups first.
DIRECT_SUM_PARTITIONS = 16


def sum_partials(partials: DataFrame, n_models: int, length: int, partitions: int):
    """Sum of per-partition ``(m, v)`` rows: for each model m, the element-wise sum of its
    ``length``-long vectors ``v``; returned as an (n_models, length) array."""
    import numpy as np
    import pandas as pd

    def add_up(batches):
        sums = {}
        for pdf in batches:
            for m, v in zip(pdf["m"], pdf["v"]):
                sums[m] = sums[m] + v if m in sums else v
        if sums:
            yield pd.DataFrame({"m": list(sums), "v": list(sums.values())})

    if partitions > DIRECT_SUM_PARTITIONS:
        partials = partials.repartition(math.isqrt(partitions)).mapInPandas(add_up, "m int, v array<double>")
    out = np.zeros((n_models, length))
    for r in partials.collect():
        out[r["m"]] += np.asarray(r["v"], dtype="float64")
    return out


def _vectors(rows: DataFrame, names: Sequence[str], label: str, weight: str | None) -> DataFrame:
    cols = [array_to_vector(F.array(*[F.col(n).cast("double") for n in names])).alias("features"),
            F.col(label).cast("double").alias("label")]
    if weight:
        cols.append(F.col(weight).cast("double").alias("weight"))
    return rows.select(*cols)


def require_two_classes(rows: DataFrame, label: str = "labeled_target") -> tuple[int, float]:
    """Row count and weight sum; fails when the rows hold fewer than two classes."""
    r = rows.agg(F.countDistinct(label).alias("k"), F.count(F.lit(1)).alias("n")).first()
    if r["k"] < 2:
        raise ValueError(f"training rows hold {r['k']} class(es); a binary model needs both")
    return r["n"], float(r["n"])


def _newton_terms(names: Sequence[str], label: str, weight: str | None):
    """A mapInPandas function: per partition, the gradient, Hessian and loss of the data term
    at the coefficients ``beta`` (intercept last), as k + k² + 1 numbers however many rows."""
    import numpy as np
    import pandas as pd

    k = len(names) + 1

    def run(batches, beta):
        g = np.zeros(k)
        h = np.zeros((k, k))
        loss = 0.0
        for pdf in batches:
            x = np.hstack([pdf[list(names)].to_numpy(dtype="float64"), np.ones((len(pdf), 1))])
            y = pdf[label].to_numpy(dtype="float64")
            w = pdf[weight].to_numpy(dtype="float64") if weight else np.ones(len(pdf))
            m = x @ beta
            p = 0.5 * (1.0 + np.tanh(0.5 * m))
            g += x.T @ (w * (p - y))
            h += (x * (w * p * (1.0 - p))[:, None]).T @ x
            loss += float(np.sum(w * (np.logaddexp(0.0, m) - y * m)))
        yield pd.DataFrame({"m": [0], "v": [np.concatenate([g, h.ravel(), [loss]])]})

    return run


def _newton_fit(rows: DataFrame, names: Sequence[str], C: float, label: str, weight: str | None,
                max_iter: int, tol: float) -> tuple[list[float], float]:
    """Newton's method on C·Σ loss + ½‖w‖²: each step is one distributed pass over the rows that
    sums k + k² + 1 numbers (k = features + 1); the k×k solve happens on the driver."""
    import numpy as np

    k = len(names) + 1
    cols = [F.col(c).cast("double").alias(c) for c in [*names, label] + ([weight] if weight else [])]
    fn = _newton_terms(names, label, weight)
    reg = np.eye(k)
    reg[-1, -1] = 0.0

    with fit_input(rows, cols, label) as (data, _, parts):
        def terms(beta):
            v = sum_partials(data.mapInPandas(lambda it: fn(it, beta), "m int, v array<double>"), 1,
                             k + k * k + 1, parts)[0]
            return v[:k], v[k:k + k * k].reshape(k, k), v[-1]

        beta = np.zeros(k)
        g, h, loss = terms(beta)
        obj = C * loss + 0.5 * beta @ reg @ beta
        for _ in range(max_iter):
            step = np.linalg.solve(C * h + reg, C * g + reg @ beta)
            t = 1.0
            while True:
                cand = beta - t * step
                g2, h2, loss2 = terms(cand)
                obj2 = C * loss2 + 0.5 * cand @ reg @ cand
                if obj2 <= obj + 1e-12 * abs(obj) or t < 1e-6:
                    break
                t *= 0.5
            beta, g, h, obj = cand, g2, h2, obj2
            if np.max(np.abs(t * step)) <= tol * max(1.0, np.max(np.abs(beta))):
                return [float(x) for x in beta[:-1]], float(beta[-1])
    raise RuntimeError(f"the logistic fit did not converge in {max_iter} steps")


def fit_logistic(rows: DataFrame, names: Sequence[str], C: float = 1.0, label: str = "labeled_target",
                 weight: str | None = None, solver: str = "newton", max_iter: int = 100,
                 tol: float = 1e-12) -> LinearModel:
    """L2-penalised logistic regression with a free intercept, sites pooled.

    ``solver='newton'`` reaches the unique optimum in a handful of distributed passes;
    ``solver='lbfgs'`` runs MLlib's ``LogisticRegression`` with λ = 1/(C·n).
    """
    if solver == "newton":
        coef, intercept = _newton_fit(rows, names, C, label, weight, max_iter, tol)
        return LinearModel(tuple(names), tuple(coef), intercept)
    n, _ = require_two_classes(rows, label)
    total = n if weight is None else rows.agg(F.sum(weight)).first()[0]
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=1.0 / (C * total),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=max(max_iter, 1000), tol=tol, family="binomial")
    if weight:
        lr.setWeightCol("weight")
    model = lr.fit(_vectors(rows, names, label, weight))
    return LinearModel(tuple(names), tuple(float(x) for x in model.coefficients.toArray()), float(model.intercept))


def predict(model: LinearModel, rows: DataFrame, keys=("site_id", "date", "labeled_target")) -> DataFrame:
    """margin = w·x + b as a Column expression; probability and class 1 when margin > 0."""
    m = model.margin()
    return rows.select(*keys, (F.lit(1.0) / (F.lit(1.0) + F.exp(-m))).alias("probability"),
                       F.when(m > 0, 1.0).otherwise(0.0).alias("prediction"))


def coefficients_frame(spark: SparkSession, model: LinearModel) -> DataFrame:
    rows = [(n, w) for n, w in zip(model.features, model.coefficients)] + [(INTERCEPT, model.intercept)]
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("coefficient", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def model_coefficients(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Coefficients with the rank of |coefficient| among features, 1 for the largest."""
    ranked = sorted(zip(model.features, model.coefficients), key=lambda t: (-abs(t[1]), t[0]))
    rows = [(n, w, i + 1) for i, (n, w) in enumerate(ranked)] + [(INTERCEPT, model.intercept, None)]
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("coefficient", T.DoubleType()),
                           T.StructField("abs_rank", T.IntegerType())])
    return spark.createDataFrame(rows, schema)


def stratified_folds(rows: DataFrame, k: int = 4, seed: int = 42, label: str = "labeled_target") -> DataFrame:
    """Fold number per row: a seeded rank within each (site, class), modulo k."""
    from pyspark.sql import Window
    order = F.md5(F.concat_ws("|", F.lit(str(seed)), F.col("site_id").cast("string"), F.col("date").cast("string")))
    w = Window.partitionBy("site_id", label).orderBy(order, "date")
    return rows.withColumn("fold", ((F.row_number().over(w) - 1) % k).cast("int"))


def log_spaced(lo: float, hi: float, n: int) -> list[float]:
    a, b = math.log10(lo), math.log10(hi)
    return [10 ** (a + (b - a) * i / (n - 1)) for i in range(n)] if n > 1 else [lo]


def _grid_terms(names: Sequence[str], label: str, weight: str, fold: str):
    """A mapInPandas function evaluating many models in one pass over a partition.

    Model j trains on the rows whose fold differs from ``excluded[j]`` (−1: every row).  Per
    model it sums the gradient, Hessian and loss of the weighted log-loss over its training
    rows, and counts correct predictions and rows of its held-out fold.
    """
    import numpy as np
    import pandas as pd

    k = len(names) + 1

    def run(batches, betas, excluded):
        m_count = len(betas)
        g = np.zeros((m_count, k))
        h = np.zeros((m_count, k, k))
        loss = np.zeros(m_count)
        correct = np.zeros(m_count)
        held = np.zeros(m_count)
        for pdf in batches:
            x = np.hstack([pdf[list(names)].to_numpy(dtype="float64"), np.ones((len(pdf), 1))])
            y = pdf[label].to_numpy(dtype="float64")
            w = pdf[weight].to_numpy(dtype="float64")
            f = pdf[fold].to_numpy()
            margin = x @ betas.T
            p = 0.5 * (1.0 + np.tanh(0.5 * margin))
            train = f[:, None] != excluded[None, :]
            wt = w[:, None] * train
            g += (wt * (p - y[:, None])).T @ x
            for j in range(m_count):
                h[j] += (x * (wt[:, j] * p[:, j] * (1.0 - p[:, j]))[:, None]).T @ x
            loss += (wt * (np.logaddexp(0.0, margin) - y[:, None] * margin)).sum(axis=0)
            val = ~train
            correct += (((margin > 0) == (y[:, None] > 0.5)) & val).sum(axis=0)
            held += val.sum(axis=0)
        rows = [np.concatenate([g[j], h[j].ravel(), [loss[j], correct[j], held[j]]]) for j in range(m_count)]
        yield pd.DataFrame({"m": np.arange(m_count), "v": rows})

    return run


def l1_quadratic(a, q, l1: float, start):
    """The b that minimises ½·bᵀAb − qᵀb + l1·Σ|b_j|, with the last entry of b free of the penalty.

    Signs are settled one after another: the minimum for the present signs is exact, the way to it
    stops where a coefficient reaches zero if that is lower, and a zero coefficient enters while
    its slope exceeds the penalty.  Each sign pattern occurs once, so this ends at the optimum.
    """
    import numpy as np

    k = len(q)
    pen = np.full(k, float(l1))
    pen[-1] = 0.0
    b = start.copy()
    signs = np.sign(b)
    settled = False
    eps = 1e-12 * max(1.0, float(np.max(np.abs(q))))
    for _ in range(100 * k):
        slope = a @ b - q
        active = (signs != 0) | (pen == 0)
        if np.max(np.abs(slope + pen * signs)[active]) <= eps or settled:
            excess = np.where(active, 0.0, np.abs(slope) - pen)
            j = int(np.argmax(excess))
            if excess[j] <= eps:
                return b
            signs[j] = -np.sign(slope[j])
            active[j] = True
        at = np.flatnonzero(active)
        goal = np.zeros(k)
        goal[at] = np.linalg.solve(a[np.ix_(at, at)], q[at] - pen[at] * signs[at])
        turns = np.flatnonzero((b * goal < 0) & (pen > 0))
        points = [goal]
        for j in turns:
            point = b + b[j] / (b[j] - goal[j]) * (goal - b)
            point[j] = 0.0
            points.append(point)
        cost = [0.5 * x @ a @ x - q @ x + pen @ np.abs(x) for x in points]
        best = int(np.argmin(cost))
        b, signs = points[best], np.sign(points[best])
        settled = best == 0 and not len(turns)  # exact for its signs
    raise RuntimeError("the signs of the penalised coefficients did not settle")


def optimality_gap(C, l1, g, beta):
    """Largest violation of the optimality conditions of each model; ``g`` is the gradient of the loss."""
    import numpy as np

    slope = C[:, None] * g
    smooth = slope[:, :-1] + (1 - l1)[:, None] * beta[:, :-1]
    at_zero = np.maximum(np.abs(smooth) - l1[:, None], 0.0)
    gap = np.where(beta[:, :-1] == 0, at_zero, np.abs(smooth + l1[:, None] * np.sign(beta[:, :-1])))
    return np.maximum(gap.max(axis=1), np.abs(slope[:, -1]))


def _fit_path(data: DataFrame, names: Sequence[str], Cs: Sequence[float], l1s, excluded, label: str, weight: str,
              fold: str, n_rows: int, partitions: int, max_iter: int, tol: float):
    """Elastic-net models (ρ, held-out fold) for each C in turn, from the strongest penalty on.

    The models of one C are fitted together by proximal Newton steps, one distributed pass each,
    from the solutions for the C before.  Yields coefficients, correct and all held-out rows.
    """
    import numpy as np

    k, m_count = len(names) + 1, len(l1s)
    l1s, excluded = np.asarray(l1s, float), np.asarray(excluded, int)
    fn = _grid_terms(names, label, weight, fold)

    def terms(betas):
        v = sum_partials(data.mapInPandas(lambda it: fn(it, betas, excluded), "m int, v array<double>"),
                         m_count, k + k * k + 3, partitions)
        return v[:, :k], v[:, k:k + k * k].reshape(m_count, k, k), v[:, -3], v[:, -2], v[:, -1]

    def objective(C, b, loss):
        w = b[:, :-1]
        return C * loss + 0.5 * (1 - l1s) * np.sum(w * w, axis=1) + l1s * np.sum(np.abs(w), axis=1)

    ridge = np.eye(k)
    ridge[-1, -1] = 0.0
    beta = np.zeros((m_count, k))
    g, h, loss, correct, held = terms(beta)
    for C in Cs:
        for _ in range(max_iter):
            open_ = optimality_gap(np.full(m_count, C), l1s, g, beta) > tol * max(1.0, C * n_rows)
            if not open_.any():
                break
            step = np.zeros_like(beta)
            for m in np.flatnonzero(open_):
                q = C * (h[m] @ beta[m] - g[m])
                step[m] = l1_quadratic(C * h[m] + (1 - l1s[m]) * ridge, q, l1s[m], beta[m]) - beta[m]
            obj, t = objective(C, beta, loss), np.ones(m_count)
            while True:
                cand = beta + t[:, None] * step
                found = terms(cand)
                worse = objective(C, cand, found[2]) > obj + 1e-12 * np.abs(obj)
                if not worse.any() or t.min() < 1e-9:
                    break
                t = np.where(worse, t * 0.5, t)
            beta, (g, h, loss, correct, held) = cand, found
        else:
            raise RuntimeError(f"the elastic-net fit for C = {C:g} did not converge in {max_iter} steps")
        yield beta, correct, held


def fit_elastic_net_cv(rows: DataFrame, names: Sequence[str], l1_ratios=(0.1, 0.5, 0.9),
                       Cs: Sequence[float] = tuple(log_spaced(1e-4, 1e4, 10)), k: int = 4,
                       label: str = "labeled_target", weight: str = "weight", seed: int = 42,
                       max_iter: int = 100, tol: float = 1e-9):
    """Elastic-net logistic model chosen by k-fold stratified cross-validation on accuracy.

    The objective is C·Σ weight·log-loss + ½(1 − ρ)‖w‖² + ρ‖w‖₁ for l1 ratio ρ.  Folds are
    stratified per site and class.  For each C, the models of all ratios are fitted together, one
    without each fold and one on all rows; the best mean held-out accuracy picks the latter.
    Every model meets its optimality conditions to ``tol`` of the size of its sums, or the fit fails.
    Returns the chosen ``LinearModel`` and a DataFrame of the grid's mean accuracies.
    """
    import numpy as np

    Cs = sorted(Cs)
    folded = stratified_folds(rows, k, seed, label)
    columns = [*[F.col(c).cast("double").alias(c) for c in [*names, label, weight]], "fold"]
    ratios, folds = zip(*[(r, f) for r in l1_ratios for f in [*range(k), -1]])
    acc, full = np.zeros((len(l1_ratios), len(Cs))), {}
    with fit_input(folded, columns, label) as (data, n_rows, partitions):
        path = _fit_path(data, names, Cs, ratios, folds, label, weight, "fold", n_rows, partitions, max_iter, tol)
        for c, (beta, correct, held) in enumerate(path):
            acc[:, c] = (correct / np.maximum(held, 1)).reshape(-1, k + 1)[:, :k].mean(axis=1)
            full.update({(r, c): beta[r * (k + 1) + k] for r in range(len(l1_ratios))})
    best = full[divmod(int(np.argmax(acc)), len(Cs))]
    model = LinearModel(tuple(names), tuple(float(x) for x in best[:-1]), float(best[-1]))
    scores = rows.sparkSession.createDataFrame(
        [(float(r), float(C), float(acc[i, j])) for i, r in enumerate(l1_ratios) for j, C in enumerate(Cs)],
        "l1_ratio double, C double, accuracy double")
    return model, scores


SITE_MODEL_SCHEMA = "site_id long, feature string, mean double, sd double, coefficient double"


def fit_sites(rows: DataFrame, names: Sequence[str], C: float = 1.0, label: str = "labeled_target",
              max_iter: int = 100, tol: float = 1e-12) -> DataFrame:
    """One logistic model per site with its own scaling, as rows of (feature, mean, sd, coefficient).

    ``rows`` are complete and not scaled. Sites are fitted side by side, each in one task, as a site has at most one row
    per day; none affects another. A constant feature has coefficient 0. Where only one class occurs, coefficients are NULL.
    """
    def fit(pdf):
        import numpy as np
        import pandas as pd

        x, y = pdf[list(names)].to_numpy(dtype="float64"), pdf["_label"].to_numpy(dtype="float64")
        mean = np.array([math.fsum(c) / len(c) for c in x.T])
        sd = np.where(x.min(axis=0) == x.max(axis=0), 0.0, np.sqrt(((x - mean) ** 2).mean(axis=0)))
        beta = np.full(len(names) + 1, np.nan)
        if len(np.unique(y)) == 2:
            z = np.hstack([np.where(sd > 0, (x - mean) / np.where(sd > 0, sd, 1.0), 0.0), np.ones((len(y), 1))])
            beta = newton(z, y, C, max_iter, tol)
        return pd.DataFrame({"site_id": pdf["site_id"].iloc[0], "feature": [*names, INTERCEPT], "mean": [*mean, None], "sd": [*sd, None],
                             "coefficient": [None if math.isnan(b) else float(b) for b in beta]})

    columns = [F.col(c).cast("double").alias(c) for c in names]
    return rows.select("site_id", F.col(label).cast("double").alias("_label"), *columns).groupBy("site_id").applyInPandas(fit, SITE_MODEL_SCHEMA)


def newton(z, y, C: float, max_iter: int, tol: float):
    """The optimum of C·Σ loss + ½‖w‖² for rows ``z``, whose last column is the intercept's."""
    import numpy as np

    reg = np.eye(z.shape[1])
    reg[-1, -1] = 0.0

    def cost(beta):
        m = z @ beta
        return C * float(np.sum(np.logaddexp(0.0, m) - y * m)) + 0.5 * beta @ reg @ beta

    beta = np.zeros(z.shape[1])
    for _ in range(max_iter):
        p = 0.5 * (1.0 + np.tanh(0.5 * (z @ beta)))
        h = C * (z * (p * (1 - p))[:, None]).T @ z + reg
        step, t, now = np.linalg.solve(h, C * z.T @ (p - y) + reg @ beta), 1.0, cost(beta)
        while cost(beta - t * step) > now + 1e-12 * abs(now) and t > 1e-6:
            t *= 0.5
        beta = beta - t * step
        if np.max(np.abs(t * step)) <= tol * max(1.0, np.max(np.abs(beta))):
            return beta
    raise RuntimeError(f"the logistic fit did not converge in {max_iter} steps")


def model_frame(spark: SparkSession, model: LinearModel, moments: dict[str, tuple[float, float]]) -> DataFrame:
    """A pooled model with its scaling: feature, mean, sd, coefficient; the intercept has no scaling."""
    rows = [(n, *moments[n], w) for n, w in zip(model.features, model.coefficients)] + [(INTERCEPT, None, None, model.intercept)]
    return spark.createDataFrame(rows, "feature string, mean double, sd double, coefficient double")


def score(stored: DataFrame, rows: DataFrame, keys: Sequence[str] = ("site_id", "date")) -> DataFrame:
    """Apply a stored model to rows that are not scaled; a row that lacks a feature keeps NULLs.

    The model, one row per feature, becomes a single expression, so no row moves.
    """
    margin, complete = F.lit(0.0), F.lit(True)
    for r in stored.collect():
        if r.feature == INTERCEPT:
            margin = margin + F.lit(r.coefficient)
        else:
            x = F.col(r.feature)
            complete = complete & x.isNotNull() & ~F.isnan(x)
            if r.sd:  # a feature that was constant in training tells nothing
                margin = margin + F.lit(r.coefficient) * (x - F.lit(r.mean)) / F.lit(r.sd)
    return (rows.select(*keys, F.when(complete, margin).alias("_margin"))
            .select(*keys, (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("_margin")))).alias("probability"),
                    F.when(F.col("_margin") > 0, 1.0).when(F.col("_margin") <= 0, 0.0).alias("prediction")))
