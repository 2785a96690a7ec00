"""The daily generation classifier: labels, weather features, training table, model, report.

    readings ─► current revision ─► complete totals ─► day labels ──┐
                                                                    ├─► join on (site, day) ─► scale ─► split ─► fit ─► report
    forecasts ─► day-ahead rows ─► one daily aggregate ─────────────┘

The training table is written to the shared folder and read back before the model steps: the
iterative fit then rereads a small stored table instead of replaying the whole lineage, and the
job survives the loss of executors after that point.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarspark.operators import evaluation, labels, models, training, weather
from solarspark.plans.storage import write_keyed

PEAK_LABEL_COLUMNS = ("mean_mid_day",)
TEMPERATURE_LABEL_COLUMNS = ("pv_all", "winter_weather")


@dataclass
class Prepared:
    rows: DataFrame          # complete, scaled rows with a 'split' column
    names: list[str]         # feature names in order
    model: models.LinearModel | None = None


def training_table(current: DataFrame, forecasts: DataFrame, monthly_temps: DataFrame | None = None,
                   label_kind: str = "peak") -> tuple[DataFrame, tuple[str, ...]]:
    """The struct-laid training table and the label-side feature columns it carries."""
    if label_kind == "peak":
        lab, cols = labels.label_by_peak_fraction(current), PEAK_LABEL_COLUMNS
    elif label_kind == "temperature":
        if monthly_temps is None:
            raise ValueError("temperature labels need the monthly temperature table")
        lab, cols = labels.label_by_temperature(current, monthly_temps), TEMPERATURE_LABEL_COLUMNS
    else:
        raise ValueError(f"unknown label kind {label_kind!r}")
    return training.build_training_table(weather.daily_weather_features(forecasts), lab, cols), cols


def prepare(table: DataFrame, label_columns: Sequence[str], split: str = "random", exclude: Sequence[str] = (),
            fit_on: str = "all", test_frac: float | None = None, seed: int = 42) -> Prepared:
    """Complete rows, split per site, scaled with moments from all rows or training rows only."""
    names = [n for n in training.feature_names(label_columns) if n not in set(exclude)]
    flat = training.flatten_training(table, label_columns)
    rows = training.complete_rows(flat, names).select("site_id", "date", "labeled_target", *names)
    if split == "random":
        rows = training.random_split(rows, 0.25 if test_frac is None else test_frac, seed)
    elif split == "chronological":
        rows = training.chronological_split(rows, 0.15 if test_frac is None else test_frac)
    else:
        raise ValueError(f"unknown split {split!r}")
    fit_rows = rows.where(F.col("split") == "train") if fit_on == "train" else None
    return Prepared(training.standardize(rows, names, fit_rows), names)


def fit_and_report(p: Prepared, model_kind: str = "logistic", C: float = 1.0) -> DataFrame:
    """Fit on the 'train' rows, predict the 'test' rows and report."""
    train = p.rows.where(F.col("split") == "train")
    if model_kind == "logistic":
        p.model = models.fit_logistic(train, p.names, C=C)
    elif model_kind == "cv":
        weighted = training.balanced_class_weights(train)
        p.model, _ = models.fit_elastic_net_cv(weighted, p.names)
    else:
        raise ValueError(f"unknown model {model_kind!r}")
    test = p.rows.where(F.col("split") == "test")
    return evaluation.classification_report(models.predict(p.model, test))


def classify_daily_generation(current: DataFrame, forecasts: DataFrame, work_dir: str,
                              monthly_temps: DataFrame | None = None, label_kind: str = "peak",
                              split: str = "random", exclude: Sequence[str] = (), fit_on: str = "all",
                              model_kind: str = "logistic") -> DataFrame:
    """Hold-out classification report for the day labels from forecast weather.

    Defaults: peak-fraction labels, ``mean_mid_day`` kept as a feature, scaling over all rows,
    a random quarter of each site held out, C = 1.
    """
    table, cols = training_table(current, forecasts, monthly_temps, label_kind)
    stored = write_keyed(table, f"{work_dir}/training_table", ["site_id", "date"])
    p = prepare(stored, cols, split=split, exclude=exclude, fit_on=fit_on)
    return fit_and_report(p, model_kind)
