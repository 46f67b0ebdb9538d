"""Logistic regressions fitted together: many folds, years or penalties from the same passes.

Rows with equal features, label and group are counted once first, so categorical features leave a
table that stops growing with the data.  Every step sums, in one job, the gradient and the curvature
of each model over that table; only these sums reach the caller, who solves for the next step.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renewcast.operators.features import base_profile, level_counts, long_levels

DENSE_VALUES = 4_000_000  # numbers that a task unfolds at a time
MAX_STEPS = 100
TOLERANCE = 1e-10


@dataclass
class Model:
    """One regression: its rows by group and label, its columns, its penalty and, once fitted, its coefficients.

    ``weights`` gives the weight of a row of (group, label); rows of other groups are left out.  Only
    the columns in ``columns`` have coefficients.  The summed log-loss is minimised together with the sum
    of absolute ('l1') or half the squared ('l2') coefficients over ``c``; the intercept is free.
    Numeric columns count after subtracting ``shift`` and dividing by ``scale``.
    """

    weights: dict[tuple[int, int], float]
    columns: np.ndarray
    c: float = 1.0
    penalty: str = "l2"
    shift: np.ndarray | float = 0.0
    scale: np.ndarray | float = 1.0
    coefficients: np.ndarray = field(default_factory=lambda: np.zeros(0))
    intercept: float = 0.0


def full_layout(df: DataFrame, cols: Sequence[str]) -> list[tuple[str, str]]:
    """All (feature, level) pairs of the rows, in a fixed order: the indicator columns of every model."""
    order = {c: i for i, c in enumerate(cols)}
    return sorted(((r["feature"], r["level"]) for r in level_counts(df, cols).select("feature", "level").collect()),
                  key=lambda x: (order[x[0]], x[1]))


def reference_columns(df: DataFrame, layout: list[tuple[str, str]], cols: Sequence[str], group: str,
                      groups: dict[int, set[int]], label: str = "label") -> dict[int, np.ndarray]:
    """For each model the indicators of the levels among its own rows, without the base level of each feature.

    ``groups`` names the groups of rows that each model learns from.
    """
    counts = (long_levels(df, cols, [label, group]).groupBy("feature", "level", F.col(group).cast("int").alias("group"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("double")).alias("positive")))
    members = df.sparkSession.createDataFrame([(m, g) for m, own in groups.items() for g in own], "model int, group int")
    rates = (counts.join(members, "group").groupBy("model", "feature", "level")
             .agg(F.sum("n").alias("n"), (F.sum("positive") / F.sum("n")).alias("renewal_rate")))
    kept = rates.join(base_profile(rates, by=["model"]), ["model", "feature"]).where("level <> base_level")
    place = {x: i for i, x in enumerate(layout)}
    columns = {m: np.zeros(len(layout), bool) for m in groups}
    for r in kept.select("model", "feature", "level").collect():
        columns[r["model"]][place[r["feature"], r["level"]]] = True
    return columns


def with_cells(df: DataFrame, layout: list[tuple[str, str]], cols: Sequence[str], out: str = "cells") -> DataFrame:
    """Add the positions of the indicators that each row has; NULL and unknown levels have none."""
    levels = df.sparkSession.createDataFrame([(f, v, i) for i, (f, v) in enumerate(layout)], "feature string, level string, position int")
    for i, c in enumerate(cols):
        own = levels.filter(F.col("feature") == c).select(F.col("level").alias(f"_l{i}"), F.col("position").alias(f"_p{i}"))
        df = df.join(own, F.col(c).cast("string") == F.col(f"_l{i}"), "left").drop(f"_l{i}")
    places = [f"_p{i}" for i in range(len(cols))]
    return df.withColumn(out, F.array_compact(F.array(*places))).drop(*places)


def counted_rows(df: DataFrame, layout: list[tuple[str, str]], cols: Sequence[str], group: str, label: str = "label",
                 numeric: Sequence[str] = ()) -> DataFrame:
    """Rows with equal features, label and group counted once: ``cells``, ``numbers``, ``label``, ``group``, ``n``."""
    counts = df.groupBy(*cols, *numeric, F.col(label).cast("int").alias("label"), F.col(group).cast("int").alias("group")).agg(
        F.count(F.lit(1)).alias("n"))
    return with_cells(counts, layout, cols).select(
        "cells", F.array(*[F.col(c).cast("double") for c in numeric]).cast("array<double>").alias("numbers"), "label", "group", "n")


def matrices(batch: pa.RecordBatch, n_indicators: int, n_numeric: int) -> Iterator[tuple[slice, np.ndarray]]:
    """The rows of a batch as dense parts: indicators, numeric columns and a column of ones."""
    width = n_indicators + n_numeric + 1
    for at in range(0, len(batch), max(1, DENSE_VALUES // width)):
        part = slice(at, min(len(batch), at + max(1, DENSE_VALUES // width)))
        cells = batch["cells"][part]
        x = np.zeros((len(cells), width))
        x[np.repeat(np.arange(len(cells)), cells.value_lengths().to_numpy()), cells.flatten().to_numpy()] = 1
        if n_numeric:
            x[:, n_indicators:-1] = batch["numbers"][part].flatten().to_numpy().reshape(len(cells), n_numeric)
        x[:, -1] = 1
        yield part, x


def scaled(x: np.ndarray, model: Model, n_indicators: int) -> np.ndarray:
    if n_indicators == x.shape[1] - 1:
        return x
    return np.hstack([x[:, :n_indicators], (x[:, n_indicators:-1] - model.shift) / model.scale, x[:, -1:]])


def loss_sums(rows: DataFrame, models: list[Model], points: dict[int, np.ndarray], n_indicators: int, n_numeric: int) -> dict:
    """For each model at its point: the summed log-loss, its gradient and its second derivatives."""
    shared = rows.sparkSession.sparkContext.broadcast((models, points))
    width = n_indicators + n_numeric + 1

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models, points = shared.value
        sums = {m: np.zeros((width + 1, width)) for m in points}
        losses = dict.fromkeys(points, 0.0)
        for batch in batches:
            group, label, n = (batch[c].to_numpy() for c in ("group", "label", "n"))
            for part, x in matrices(batch, n_indicators, n_numeric):
                for m, point in points.items():
                    weight = np.array([models[m].weights.get(k, 0.0) for k in zip(group[part].tolist(), label[part].tolist())])
                    used = np.flatnonzero(weight)
                    xs, y, w = scaled(x[used], models[m], n_indicators), label[part][used], (weight * n[part])[used]
                    margin = xs @ point
                    chance = 1 / (1 + np.exp(-margin))
                    losses[m] += float(w @ (np.logaddexp(0, margin) - y * margin))
                    sums[m][0] += (w * (chance - y)) @ xs
                    sums[m][1:] += xs.T @ (xs * (w * chance * (1 - chance))[:, None])
        for m, s in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(s.size + 1, m)), pa.array(np.arange(s.size + 1)),
                                              pa.array(np.append(s.ravel(), losses[m]))], ["model", "place", "value"])

    total = (rows.mapInArrow(partial, "model bigint, place bigint, value double").groupBy("model", "place")
             .agg(F.sum("value").alias("value")).groupBy("model")
             .agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "value"))), lambda s: s["value"]).alias("sums")))
    found = {}
    for r in total.collect():
        values = np.array(r["sums"])
        grid = values[:-1].reshape(width + 1, width)
        found[r["model"]] = values[-1], grid[0], grid[1:]
    return {m: found.get(m, (0.0, np.zeros(width), np.zeros((width, width)))) for m in points}


def next_point(point: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, free: np.ndarray, strength: float,
               penalty: str) -> np.ndarray:
    """The minimum of the loss's second-order model plus the penalty, over the columns in ``free`` and the intercept."""
    used = np.append(np.flatnonzero(free), len(point) - 1)
    h, g, w = curvature[np.ix_(used, used)], gradient[used], point[used]
    out = np.zeros_like(point)
    if penalty == "l2":
        ridge = np.append(np.full(len(used) - 1, strength), 1e-12)
        out[used] = w - np.linalg.solve(h + np.diag(ridge), g + ridge * w)
        return out
    new, slope = w.copy(), g.copy()  # slope: gradient of the second-order model at the new point
    for _ in range(10_000):
        moved = 0.0
        for j in range(len(used)):
            if h[j, j] <= 1e-12:
                step = -new[j] if j < len(used) - 1 else 0.0
            else:
                target = new[j] - slope[j] / h[j, j]
                if j < len(used) - 1:
                    target = np.sign(target) * max(abs(target) - strength / h[j, j], 0.0)
                step = target - new[j]
            if step:
                new[j] += step
                slope += h[:, j] * step
                moved = max(moved, abs(step))
        if moved < TOLERANCE:
            break
    out[used] = new
    return out


def fit(rows: DataFrame, models: list[Model], n_indicators: int, n_numeric: int = 0) -> list[Model]:
    """Fit all models to counted rows; each step is one job for all that have not reached their optimum.

    A step that raises a model's objective is halved until it does not.  A model without rows keeps
    zero coefficients.
    """
    width = n_indicators + n_numeric + 1
    best = {m: np.zeros(width) for m in range(len(models))}
    objective = dict.fromkeys(best, np.inf)
    tried = dict(best)
    for _ in range(MAX_STEPS):
        if not tried:
            break
        for m, (loss, gradient, curvature) in loss_sums(rows, models, tried, n_indicators, n_numeric).items():
            model, point = models[m], tried[m]
            size = np.abs(point[:-1]).sum() if model.penalty == "l1" else (point[:-1] ** 2).sum() / 2
            if loss + size / model.c > objective[m] + 1e-9 * max(1.0, abs(loss)):
                tried[m] = (best[m] + point) / 2
            else:
                best[m], objective[m] = point, loss + size / model.c
                tried[m] = next_point(point, gradient, curvature, model.columns, 1 / model.c, model.penalty)
            if np.abs(tried[m] - best[m]).max() < TOLERANCE ** 0.8:
                best[m] = tried.pop(m)
    for m, model in enumerate(models):
        model.coefficients, model.intercept = best[m][:-1], float(best[m][-1])
    return models


def predict(rows: DataFrame, models: dict[int, Model], n_indicators: int, n_numeric: int = 0, model_of: str = "group",
            out: str = "probability") -> DataFrame:
    """Add the chance of label 1 by the model whose number stands in column ``model_of``; NULL if there is none."""
    shared = rows.sparkSession.sparkContext.broadcast(models)

    @F.arrow_udf("double")
    def chance(cells: pa.Array, numbers: pa.Array, number: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([cells, numbers], ["cells", "numbers"])
        wanted, result = number.to_numpy(zero_copy_only=False), np.full(len(cells), np.nan)
        for part, x in matrices(batch, n_indicators, n_numeric):
            for m, model in shared.value.items():
                own = np.flatnonzero(wanted[part] == m)
                margin = (scaled(x[own], model, n_indicators) * np.append(model.coefficients, model.intercept)).sum(axis=1)
                result[part.start + own] = 1 / (1 + np.exp(-margin))
        return pa.array(result, from_pandas=True)

    return rows.withColumn(out, chance("cells", "numbers", F.col(model_of).cast("bigint")))


def average_precision_by(df: DataFrame, group: str, weight: str = "n", label: str = "label", probability: str = "probability") -> DataFrame:
    """Average precision in each group of counted rows; 0 where no row has label 1."""
    at = df.groupBy(group, probability).agg(F.sum(weight).alias("_n"), F.sum(F.col(weight) * F.col(label)).alias("_pos"))
    higher = Window.partitionBy(group).orderBy(F.desc(probability))
    precision = F.sum("_pos").over(higher) / F.sum("_n").over(higher)
    return (at.withColumn("_area", F.col("_pos") * precision).groupBy(group)
            .agg(F.coalesce(F.try_divide(F.sum("_area"), F.sum("_pos").cast("double")), F.lit(0.0)).alias("average_precision")))
