"""Fit isotonic and logistic curves to each series.

Spark collects each series, which has at most one reading per day, into one row. NumPy then fits all
series in an Arrow batch at once, vectorized over their concatenated readings.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    inline,
    size,
    sort_array,
    struct,
)

from fieldpace.operators.series import readings
from fieldpace.schemas import LOGICAL_KEY, SERIES_KEY

_FIT_ITERATIONS = 15
# Initial daily growth rates for a slow, a typical and a fast season.
_INITIAL_RATES = (0.03, 0.1, 0.4)
_LOG_RATE_RANGE = (np.log(1e-6), np.log(5.0))


def _collect_series_points(published: DataFrame) -> DataFrame:
    points = sort_array(collect_list(struct("report_date", "progress_pct")))
    # Repartition first, since map-side aggregation doesn't reduce the shuffle size for collect_list.
    return (
        readings(published)
        .repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(points.alias("points"))
    )


def _flatten(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's flattened values and the series index of each value."""
    series_idx = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    return lists.flatten().to_numpy().astype(float), series_idx


def enforce_monotonicity(published: DataFrame) -> DataFrame:
    """Return each reading with `repaired_pct`, its value in the series' non-decreasing least-squares fit."""
    isotonic_udf = arrow_udf(_fit_isotonic, "array<double>")
    repaired = _collect_series_points(published).withColumn(
        "repaired_pct", isotonic_udf("points.progress_pct")
    )
    exploded = repaired.select(
        *SERIES_KEY, inline(arrays_zip("points", "repaired_pct"))
    )
    return exploded.select(*SERIES_KEY, "points.*", "repaired_pct").select(
        *LOGICAL_KEY, "progress_pct", "repaired_pct"
    )


def _fit_isotonic(series: pa.Array) -> pa.Array:
    """Fit an isotonic regression to each series using the pool adjacent violators algorithm."""
    sums, series_idx = _flatten(series)
    sizes = np.ones(len(sums), dtype=np.int64)
    while True:
        means = sums / sizes
        violations = (series_idx[1:] == series_idx[:-1]) & (means[1:] < means[:-1])
        if not violations.any():
            offsets = np.concatenate(
                ([0], np.cumsum(series.value_lengths().to_numpy()))
            )
            return pa.ListArray.from_arrays(
                offsets.astype(np.int32), np.repeat(means, sizes)
            )
        starts = np.flatnonzero(np.concatenate(([True], ~violations)))
        sums = np.add.reduceat(sums, starts)
        sizes = np.add.reduceat(sizes, starts)
        series_idx = series_idx[starts]


def fit_logistic_curves(
    published: DataFrame, min_readings: int = 6, min_rising: int = 3
) -> DataFrame:
    """Fit `1 / (1 + exp(-rate * (day - midpoint_day)))` to each series by least squares and report the RMSE.

    Days are counted from `first_date`. A series needs at least `min_rising` readings strictly between
    5 and 95 percent, because the flat tails don't constrain the rate.
    """
    num_rising = size(
        F.filter("points.progress_pct", lambda value: (value > 0.05) & (value < 0.95))
    )
    series = _collect_series_points(published).filter(
        (size("points") >= min_readings) & (num_rising >= min_rising)
    )
    logistic_udf = arrow_udf(
        _fit_logistic, "midpoint_day double, rate double, rmse double"
    )
    return series.select(
        *SERIES_KEY,
        size("points").cast("long").alias("readings"),
        col("points.report_date")[0].alias("first_date"),
        logistic_udf("points.report_date", "points.progress_pct").alias("fit"),
    ).select(*SERIES_KEY, "readings", "first_date", "fit.*")


def _fit_logistic(dates: pa.Array, series: pa.Array) -> pa.Array:
    """Fit midpoint and log rate with multi-start Levenberg-Marquardt, keeping the best fit per series."""
    values, series_idx = _flatten(series)
    days = dates.flatten().cast(pa.int32()).to_numpy().astype(float)
    starts = np.searchsorted(series_idx, np.arange(len(series)))
    days -= days[starts][series_idx]

    def sum_by_series(terms: np.ndarray) -> np.ndarray:
        return np.add.reduceat(terms, starts, axis=-1)

    def evaluate(
        midpoint: np.ndarray, log_rate: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        exponent = np.exp(log_rate)[:, series_idx] * (days - midpoint[:, series_idx])
        curve = 0.5 + 0.5 * np.tanh(exponent / 2)
        return exponent, curve, sum_by_series((values - curve) ** 2)

    # Initialize the midpoint from the area above the curve, which equals it by symmetry and is robust to outliers.
    widths = np.maximum(np.diff(days, prepend=0.0), 0.0)
    midpoint = np.tile(
        sum_by_series(widths * (1 - (values + np.roll(values, 1)) / 2)),
        (len(_INITIAL_RATES), 1),
    )
    log_rate = np.log(_INITIAL_RATES)[:, None] + np.zeros_like(midpoint)
    damping = np.full_like(midpoint, 0.01)
    for _ in range(_FIT_ITERATIONS):
        exponent, curve, error = evaluate(midpoint, log_rate)
        slope = curve * (1 - curve)
        residual = values - curve
        jac_shift, jac_rate = -slope, slope * exponent
        # Solve the damped normal equations [[a, b], [b, c]] x = [g, h], and keep steps that lower the error.
        a = sum_by_series(jac_shift**2) * (1 + damping)
        b = sum_by_series(jac_shift * jac_rate)
        c = sum_by_series(jac_rate**2) * (1 + damping)
        g = sum_by_series(jac_shift * residual)
        h = sum_by_series(jac_rate * residual)
        determinant = np.maximum(a * c - b * b, 1e-30)
        next_midpoint = midpoint + np.clip(
            (c * g - b * h) / determinant, -3, 3
        ) / np.exp(log_rate)
        next_log_rate = np.clip(
            log_rate + np.clip((a * h - b * g) / determinant, -1, 1), *_LOG_RATE_RANGE
        )
        improved = evaluate(next_midpoint, next_log_rate)[2] < error
        midpoint, log_rate = np.where(improved, next_midpoint, midpoint), np.where(
            improved, next_log_rate, log_rate
        )
        damping *= np.where(improved, 0.3, 10.0)

    error = evaluate(midpoint, log_rate)[2]
    best = error.argmin(axis=0), np.arange(len(series))
    rmse = np.sqrt(error[best] / series.value_lengths().to_numpy())
    return pa.StructArray.from_arrays(
        [midpoint[best], np.exp(log_rate[best]), rmse], ["midpoint_day", "rate", "rmse"]
    )
