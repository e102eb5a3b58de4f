"""Model selection and forecast blending."""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import metrics
from shelfcast.functions.numeric import TOLERANCE
from shelfcast.operators.ordering import first_row_per_group

N_SELECTION_STEPS = 15

# Ensemble selection runs in memory, on a matrix with a cell for every pair of models.
MAX_MODELS = 500


def select_best_forecasts_per_series(
    latest_df: DataFrame, past_pairs_df: DataFrame
) -> DataFrame:
    """Return each series' latest forecasts from the model with the lowest past RMSE on it."""
    keys = ["id", "model_name"]
    candidates_df = (
        past_pairs_df.groupBy(*keys)
        .agg(metrics.rmse().alias("past_rmse"))
        .join(latest_df.where(F.isnotnull("predicted")), keys, "left_semi")
        .withColumn("rounded_rmse", F.round("past_rmse", 9))
    )
    best_df = first_row_per_group(candidates_df, ["id"], ["rounded_rmse", "model_name"])
    return latest_df.join(best_df, keys).select(
        "id", "date", "model_name", "predicted", "past_rmse"
    )


def inverse_error_weights(past_pairs_df: DataFrame) -> DataFrame:
    """Return each model's `past_rmse` and a `weight` inversely proportional to it."""
    rmse_df = past_pairs_df.groupBy("model_name").agg(metrics.rmse().alias("past_rmse"))
    return rmse_df.withColumn("weight", 1 / F.greatest("past_rmse", F.lit(TOLERANCE)))


def blend_forecasts(
    forecasts_df: DataFrame, weights: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the weighted mean and count (`n_models`) of non-null forecasts, grouped by `keys`."""
    join_keys = [name for name in weights.columns if name in forecasts_df.columns]
    weighted_mean = F.sum(F.col("weight") * F.col("predicted")) / F.sum("weight")
    # Clamp the mean so that rounding error cannot push it outside the range of its inputs.
    clamped_mean = F.least(
        F.greatest(weighted_mean, F.min("predicted")), F.max("predicted")
    )
    return (
        forecasts_df.where(F.isnotnull("predicted"))
        .join(weights, join_keys)
        .groupBy(*keys)
        .agg(
            F.count("*").cast("int").alias("n_models"), clamped_mean.alias("predicted")
        )
    )


@dataclass(frozen=True)
class ErrorProducts:
    """The Gram matrix of model errors, computed over the points that all models forecast.

    The squared error of any weighted mean of the models is a quadratic form in this small matrix.
    One pass over the data is therefore enough to evaluate any number of ensembles.
    """

    models: Sequence[str]
    n_points: int
    sums: np.ndarray

    def __add__(self, other: "ErrorProducts") -> "ErrorProducts":
        return ErrorProducts(
            self.models, self.n_points + other.n_points, self.sums + other.sums
        )

    def rmse(self, weights: np.ndarray) -> float:
        """Return the RMSE of the models' weighted mean. `weights` need not be normalized."""
        return math.sqrt(max(weights @ self.sums @ weights, 0) / self.n_points) / float(
            weights.sum()
        )


def compute_error_products(pairs_df: DataFrame, models: Sequence[str]) -> ErrorProducts:
    """Compute the error Gram matrix of `models`, given one forecast per model, `id` and `date`."""
    models = sorted(models)
    n_models = len(models)
    if n_models > MAX_MODELS:
        raise ValueError(f"an ensemble is chosen from at most {MAX_MODELS} models")
    errors = F.sort_array(
        F.collect_list(F.struct("model_name", metrics.error().alias("error")))
    )
    errors_df = (
        pairs_df.where(F.col("model_name").isin(models))
        .groupBy("id", "date")
        .agg(errors["error"].alias("errors"))
        .where(F.size("errors") == n_models)
        .select("errors")
    )

    def compute_partial_sums(batches):
        for batch in filter(len, batches):
            matrix = np.stack(batch["errors"])
            products = (matrix.T @ matrix).ravel()
            yield pd.DataFrame(
                {"cell": range(n_models * n_models), "total": products, "n": len(batch)}
            )

    partial_sums_df = errors_df.mapInPandas(
        compute_partial_sums, "cell long, total double, n long"
    )
    cells = sorted(
        partial_sums_df.groupBy("cell").agg(F.sum("total"), F.sum("n")).collect()
    )
    if not cells:
        return ErrorProducts(models, 0, np.zeros((n_models, n_models)))
    _, totals, counts = zip(*cells)
    return ErrorProducts(models, counts[0], np.reshape(totals, (n_models, n_models)))


@dataclass(frozen=True)
class SelectionStep:
    """One selection step: the model added, its current weight and the resulting ensemble RMSE."""

    step_no: int
    model_name: str
    n_points: int
    rmse: float
    weight: float


def select_members(
    products: ErrorProducts, n_steps: int = N_SELECTION_STEPS
) -> list[SelectionStep]:
    """Build an ensemble by greedily adding, with replacement, the model that minimizes its RMSE.

    This is the ensemble selection of Caruana et al. (2004). Near ties are broken by model name.
    """
    if not products.n_points:
        return []
    steps = []
    counts = np.zeros(len(products.models))
    for step_no in range(1, n_steps + 1):
        errors = np.array(
            [products.rmse(counts + one_hot) for one_hot in np.eye(len(counts))]
        )
        best_idx = int(np.argmax(errors <= errors.min() * (1 + TOLERANCE)))
        counts[best_idx] += 1
        name = products.models[best_idx]
        rmse = errors[best_idx]
        weight = counts[best_idx] / step_no
        steps.append(
            SelectionStep(step_no, name, products.n_points, float(rmse), float(weight))
        )
    return steps


def get_best_weights(steps: Sequence[SelectionStep]) -> dict[str, float]:
    """Return the model weights at the step with the lowest RMSE."""
    n_members = min(steps, key=lambda step: step.rmse).step_no if steps else 0
    counts = Counter(step.model_name for step in steps[:n_members])
    return {name: count / n_members for name, count in counts.items()}
