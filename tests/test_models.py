"""Model fits against an exact NumPy Newton solution, and the model-side reports."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from solarspark.operators import evaluation, models, training
from solarspark.plans import jobs


def newton(x, y, C=1.0, w=None):
    """Minimise C·Σ w·log-loss + ½‖coef‖² with a free intercept, to machine precision."""
    xb = np.hstack([x, np.ones((len(x), 1))])
    w = np.ones(len(x)) if w is None else w
    beta = np.zeros(xb.shape[1])
    reg = np.eye(xb.shape[1])
    reg[-1, -1] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-(xb @ beta)))
        g = C * xb.T @ (w * (p - y)) + reg @ beta
        h = C * xb.T @ (xb * (w * p * (1 - p))[:, None]) + reg
        step = np.linalg.solve(h, g)
        beta -= step
        if np.abs(step).max() < 1e-14:
            break
    return beta


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(7)
    n, k = 300, 6
    x = rng.normal(size=(n, k))
    x[:, 5] = 0.0  # a constant (scaled) feature
    logits = x @ np.array([1.5, -2.0, 0.5, 0.0, 0.3, 0.0]) + 0.4
    y = (rng.uniform(size=n) < 1 / (1 + np.exp(-logits))).astype(float)
    names = [f"f{i}" for i in range(k)]
    pdf = pd.DataFrame(x, columns=names)
    pdf["labeled_target"] = y
    pdf["site_id"] = np.arange(n) % 3
    pdf["date"] = pd.Timestamp("2022-06-01") + pd.to_timedelta(np.arange(n), unit="D")
    return spark.createDataFrame(pdf).repartition(5), names, x, y


def close(got, want):
    err = np.abs(got - want)
    return bool(np.all((err <= 1e-6) | (err <= 1e-4 * np.abs(want))))


def test_newton_matches_exact_optimum(data):
    df, names, x, y = data
    m = models.fit_logistic(df, names)
    assert close(np.array(m.coefficients + (m.intercept,)), newton(x, y))
    assert abs(m.coefficients[5]) < 1e-12


def test_mllib_solver_matches_exact_optimum(data):
    df, names, x, y = data
    m = models.fit_logistic(df, names, solver="lbfgs")
    assert close(np.array(m.coefficients + (m.intercept,)), newton(x, y))


def test_weighted_fit_matches_weighted_optimum(data):
    df, names, x, y = data
    wdf = training.balanced_class_weights(df)
    n1 = y.sum()
    w = np.where(y == 1, len(y) / (2 * n1), len(y) / (2 * (len(y) - n1)))
    m = models.fit_logistic(wdf, names, weight="weight", C=0.5)
    assert close(np.array(m.coefficients + (m.intercept,)), newton(x, y, C=0.5, w=w))
    sums = {r.labeled_target: r.s for r in wdf.groupBy("labeled_target").agg(F.sum("weight").alias("s")).collect()}
    assert all(abs(s - len(y) / 2) < 1e-9 for s in sums.values())


def test_one_class_fails(data):
    df, names, _, _ = data
    with pytest.raises(ValueError):
        models.fit_logistic(df.where("labeled_target = 1.0"), names)


def test_predict_and_ranked_coefficients(spark, data):
    df, names, x, y = data
    m = models.fit_logistic(df, names)
    pred = models.predict(m, df).toPandas().sort_values("date")
    beta = newton(x, y)
    margin = np.hstack([x, np.ones((len(x), 1))]) @ beta
    safe = np.abs(margin) > 1e-6
    assert np.all(pred["prediction"].to_numpy()[safe] == (margin[safe] > 0))
    assert np.allclose(pred["probability"].to_numpy(), 1 / (1 + np.exp(-margin)), atol=1e-9)
    ranked = {r.feature: r.abs_rank for r in models.model_coefficients(spark, m).collect()}
    top = max(range(len(names)), key=lambda i: abs(beta[i]))
    assert ranked[names[top]] == 1 and ranked[models.INTERCEPT] is None


def test_fixed_coefficients_give_known_report(spark):
    m = models.LinearModel(("a",), (1.0,), -0.5)
    df = spark.createDataFrame([(1.0, 1.0), (0.0, 1.0), (0.0, 0.0), (1.0, 0.0)], "a double, labeled_target double")
    rep = {r.label: r for r in evaluation.classification_report(models.predict(m, df, keys=("labeled_target",))).collect()}
    assert rep["accuracy"].f1 == 0.5 and rep["1"].support == 2


def test_elastic_net_cv_runs_and_refits(data):
    df, names, _, _ = data
    weighted = training.balanced_class_weights(df)
    model, scores = models.fit_elastic_net_cv(weighted, names, Cs=(0.1, 10.0), l1_ratios=(0.5,), max_iter=50)
    assert len(model.coefficients) == len(names)
    assert scores.count() == 2 and all(0 <= r.accuracy <= 1 for r in scores.collect())


def test_correlation_matrix_matches_pairwise_pandas(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"a": rng.normal(size=40), "b": rng.normal(size=40), "c": 2.0})
    pdf["d"] = pdf["a"] * 0.5 + rng.normal(size=40) * 0.1
    pdf.loc[::4, "b"] = np.nan  # missing values: pairwise-complete rows only
    df = spark.createDataFrame(pdf).repartition(3)
    got = {(r.col_a, r.col_b): r.corr for r in evaluation.correlation_matrix(df, list(pdf.columns)).collect()}
    want = pdf.corr()
    for a in pdf.columns:
        for b in pdf.columns:
            if "c" in (a, b):
                assert got[(a, b)] is None
            else:
                assert got[(a, b)] == pytest.approx(want.loc[a, b], abs=1e-9)
    top = evaluation.top_correlated_features(df, list(pdf.columns), "a", k=2).collect()
    assert [r.feature for r in top] == ["a", "d"] and top[0].corr == pytest.approx(1.0)


def violation(x, y, b, C, rho):
    """How far b is from the optimum of C·Σ w·loss + ½(1−ρ)‖β‖² + ρ‖β‖₁ with balanced weights: zero
    coefficients have |∂| ≤ ρ and the others balance the gradient exactly."""
    w = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
    xb = np.hstack([x, np.ones((len(x), 1))])
    g = C * xb.T @ (w * (0.5 + 0.5 * np.tanh(0.5 * (xb @ b)) - y))
    v, g0 = b[:-1], g[:-1]
    off = np.where(v == 0, np.maximum(np.abs(g0) - rho, 0), np.abs(g0 + (1 - rho) * v + rho * np.sign(v)))
    return max(abs(g[-1]), off.max())


def test_elastic_net_fit_meets_optimality_conditions(data):
    df, names, x, y = data
    m, _ = models.fit_elastic_net_cv(training.balanced_class_weights(df), names, Cs=(0.5,), l1_ratios=(0.5,))
    assert violation(x, y, np.array(m.coefficients + (m.intercept,)), 0.5, 0.5) < 1e-6


def test_whole_penalty_grid_converges_on_the_training_table(spark, sf001):
    rows, names = jobs._scaled(spark, sf001, "elastic_net_test")
    m, scores = models.fit_elastic_net_cv(training.balanced_class_weights(rows), names)
    grid = scores.collect()
    assert len(grid) == 30
    best = max(grid, key=lambda r: r.accuracy)  # the first of equals, as in the fit
    pdf = rows.select(*names, "labeled_target").toPandas()
    b = np.array(m.coefficients + (m.intercept,))
    y = pdf["labeled_target"].to_numpy(float)
    assert violation(pdf[names].to_numpy(float), y, b, best.C, best.l1_ratio) < 1e-7 * max(1, best.C * len(y))


def test_unfinished_fit_is_an_error(data):
    df, names, _, _ = data
    with pytest.raises(RuntimeError, match="did not converge"):
        models.fit_logistic(df, names, max_iter=1)


def test_fit_sums_added_by_spark_match(data, monkeypatch):
    """With many partitions the per-partition sums are added by key in Spark; same optimum."""
    df, names, x, y = data
    monkeypatch.setattr(models, "DIRECT_SUM_PARTITIONS", 0)
    m = models.fit_logistic(df, names)
    assert close(np.array(m.coefficients + (m.intercept,)), newton(x, y))
