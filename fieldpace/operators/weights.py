"""Estimate the state weights in a publisher's totals using simplex-constrained least squares."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    flatten,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from fieldpace.operators.series import readings

_SEASON_KEY = ["publisher_id", "crop", "crop_season"]
_FIT_RESULT_TYPE = pa.struct({"weights": pa.list_(pa.float64()), "rmse": pa.float64()})
_TOLERANCE = 1e-13


def implied_state_weights(published: DataFrame) -> DataFrame:
    """Fit each state's `weight` to the reported totals, per publisher, crop and season.

    Only complete `reports` are used: those with every state of the season and exactly one total. A season needs at
    least as many of them as it has states. It has at most two reports a day, so it is collected into one row and
    solved after a single shuffle.
    """
    is_total = col("is_total")
    progress = col("progress_pct")
    reports = (
        readings(published)
        .repartition(*_SEASON_KEY)
        .groupBy(*_SEASON_KEY, "report_date", "activity")
    )
    reports = reports.agg(
        sort_array(collect_list(when(~is_total, struct("state", progress)))).alias(
            "parts"
        ),
        collect_list(when(is_total, progress)).alias("totals"),
    )
    # Weights sum to one, so a total's residual is the weighted sum of the states' deviations from it.
    deviations = when(
        size("totals") == 1,
        transform("parts.progress_pct", lambda pct: pct - col("totals")[0]),
    )
    seasons = reports.groupBy(*_SEASON_KEY).agg(
        sort_array(array_distinct(flatten(collect_set("parts.state")))).alias("states"),
        sort_array(collect_list(deviations)).alias("gaps"),
    )
    complete = seasons.withColumn(
        "gaps", F.filter("gaps", lambda report: size(report) == size("states"))
    )
    solvable = complete.filter(size("states").between(1, size("gaps")))
    fitted = solvable.withColumn(
        "fit", arrow_udf(_fit_seasons, "weights array<double>, rmse double")("gaps")
    )
    by_state = fitted.select("*", posexplode("states").alias("place", "state"))
    weight = col("fit.weights")[col("place")].alias("weight")
    return by_state.select(
        *_SEASON_KEY,
        "state",
        size("gaps").cast("long").alias("reports"),
        weight,
        "fit.rmse"
    )


def _fit_seasons(seasons: pa.Array) -> pa.Array:
    fits = []
    for season in seasons:
        deviations = season.values.flatten().to_numpy().reshape(len(season), -1)
        weights = solve_min_norm_weights(deviations)
        fits.append((weights, float(np.sqrt(np.mean((deviations @ weights) ** 2)))))
    return pa.array(fits, _FIT_RESULT_TYPE)


def solve_min_norm_weights(matrix: np.ndarray) -> np.ndarray:
    """Return non-negative weights summing to one that minimise the norm of `matrix @ weights` (Wolfe, 1976).

    Each iteration adds the column with the steepest descent to the active set. The weights then move toward the
    affine minimiser of the active columns, and any column whose weight reaches zero is removed from the set.
    """
    gram = matrix.T @ matrix / len(matrix)
    weights = np.eye(len(gram))[gram.diagonal().argmin()]
    loss = np.inf
    while weights @ gram @ weights < loss - _TOLERANCE:
        loss = weights @ gram @ weights
        active = weights > 0
        active[(gram @ weights).argmin()] = True
        while True:
            candidate = np.zeros(len(weights))
            candidate[active] = np.linalg.lstsq(
                gram[np.ix_(active, active)] + 1, np.ones(active.sum())
            )[0]
            candidate /= candidate.sum()
            negative_indices = np.flatnonzero(candidate < 0)
            if not len(negative_indices):
                break
            step_sizes = weights[negative_indices] / (
                weights[negative_indices] - candidate[negative_indices]
            )
            weights = np.maximum(weights + step_sizes.min() * (candidate - weights), 0)
            active[negative_indices[step_sizes.argmin()]] = False
        weights = candidate
    return weights
