"""Forecasts of field progress.

Each model trains only on rows dated before `cutoff` and predicts for rows on or after it. Features use only
current and earlier readings in the same series, so later reports never leak into a prediction.
"""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    floor,
    greatest,
    last,
    lit,
    median,
    rint,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from fieldpace.functions.measures import GAP_THRESHOLD, difference, null_if_out_of_range
from fieldpace.models.linear import (
    FitResult,
    clamp,
    fit_logistic_regression,
    fit_linear_regression,
    logit,
    sigmoid,
)
from fieldpace.operators.series import (
    MAX_WEEKLY_GAP_DAYS,
    series_window,
    readings,
    filter_state_readings,
    with_day_no,
)
from fieldpace.schemas import LOGICAL_KEY, SERIES_KEY
from fieldpace.storage import stage

# Weekly progress rarely exceeds this; a larger gain is more likely a reporting error.
_MAX_WEEKLY_GAIN = 0.4
# Weekly gain in a typical season, in log odds.
_DEFAULT_WEEKLY_LOGIT_GAIN = 0.9
# Rank risk scores within this many buckets to avoid sorting them all in a single task.
_RISK_BUCKETS = 10_000


class Forecast(NamedTuple):
    """Predictions and a single row of evaluation metrics.

    The `method` column of `scores` is `fitted`, or `rule of thumb` if there were no training `examples`.
    """

    predictions: DataFrame
    scores: DataFrame


def _weekly_change(value: Column, lag: int = 0) -> Column:
    """Return the weekly rate of change in `value` over the interval ending `lag` readings ago."""

    def diff(column: Column) -> Column:
        return (F.lag(column, lag).over(series_window()) if lag else column) - F.lag(
            column, lag + 1
        ).over(series_window())

    return try_divide(diff(value) * 7, diff(col("day_no")))


def _with_momentum(df: DataFrame) -> DataFrame:
    """Add the latest weekly `gain` and the preceding `earlier_gain`. After a gap, `gain` uses `prev_week_pct` if valid."""
    progress = col("progress_pct")
    is_weekly = (
        col("day_no") - F.lag("day_no").over(series_window()) <= MAX_WEEKLY_GAP_DAYS
    )
    weekly_change = _weekly_change(progress)
    gain = coalesce(
        when(is_weekly, weekly_change),
        progress - null_if_out_of_range("prev_week_pct"),
        weekly_change,
    )
    return with_day_no(df).withColumns(
        {"gain": gain, "earlier_gain": coalesce(_weekly_change(progress, 1), gain)}
    )


def _lead_by_days(value: Column, days: int) -> Column:
    """Return `value` exactly `days` days later in the series. Use only for labels; as a feature it leaks future data."""
    return F.max(value).over(series_window().rangeBetween(days, days))


def _clamp_gain(gain: Column | str) -> Column:
    return clamp(zeroifnull(gain), 0.0, _MAX_WEEKLY_GAIN)


def forecast_next_week(published: DataFrame, cutoff: date) -> Forecast:
    """Forecast progress seven days after each reading, evaluated by mean absolute error against a no-change baseline."""
    progress = col("progress_pct")
    report_date = col("report_date")
    actual = col("actual_pct")
    df = _with_momentum(readings(published))
    df = stage(
        df.select(
            *LOGICAL_KEY,
            progress,
            "gain",
            "earlier_gain",
            _lead_by_days(progress, 7).alias("actual_pct"),
        )
    )

    # Gains peak mid-season and shrink near completion, so scale terms by the logistic slope or remaining progress.
    remaining = 1 - progress
    slope = progress * remaining
    sqrt_slope = sqrt(slope)
    raw_gain = zeroifnull("gain")
    gain = _clamp_gain("gain")
    prev_gain = _clamp_gain("earlier_gain")
    is_stalled = when(F.abs("gain") < 0.02, 1.0).otherwise(0.0)
    season_terms = [
        progress,
        slope,
        sqrt_slope,
        slope * progress,
        sqrt_slope * progress,
        col("gain").isNull().cast("double") * sqrt_slope,
    ]
    momentum_terms = [
        gain * remaining,
        gain * slope,
        gain * sqrt_slope,
        gain * gain * remaining,
        sqrt(gain) * remaining,
        sqrt(gain) * sqrt_slope,
    ]
    recovery_terms = [
        prev_gain * remaining,
        prev_gain * sqrt_slope,
        is_stalled * slope,
        is_stalled * prev_gain * remaining,
    ]
    outlier_terms = [
        greatest(-raw_gain, lit(0.0)),
        greatest(raw_gain - _MAX_WEEKLY_GAIN, lit(0.0)) * remaining,
    ]
    features = [*season_terms, *momentum_terms, *recovery_terms, *outlier_terms]
    fit = fit_linear_regression(
        df.filter(report_date < cutoff - timedelta(7)),
        features,
        actual - progress,
        fallback=gain * remaining,
    )

    predicted = clamp(progress + fit.prediction, 0.0, 1.0).alias("predicted_pct")
    predictions = df.filter(report_date >= cutoff).select(
        *LOGICAL_KEY, progress, predicted, actual
    )
    return _build_forecast(
        fit,
        predictions,
        _compute_error_metrics(
            predictions, actual, col("predicted_pct"), baseline=progress
        ),
    )


def forecast_finish_date(published: DataFrame, cutoff: date) -> Forecast:
    """Forecast the days from each state series' halfway reading to 90 percent, evaluated against a median baseline."""
    progress = col("progress_pct")
    actual = col("actual_days")
    full_window = series_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    half_date, finish_date = (
        F.min(when(progress >= threshold, col("report_date"))).over(full_window)
        for threshold in (0.5, 0.9)
    )
    df = _with_momentum(filter_state_readings(published)).withColumns(
        {"half_date": half_date, "finish_date": finish_date}
    )
    halfway_df = df.filter(col("report_date") == col("half_date"))
    halfway_df = stage(
        halfway_df.select(
            *SERIES_KEY, "half_date", "finish_date", progress, "gain", "earlier_gain"
        )
    )
    halfway_df = halfway_df.withColumn(
        "actual_days", datediff("finish_date", "half_date")
    )
    train_df = halfway_df.filter(col("finish_date") < cutoff)

    remaining = greatest(logit(lit(0.9)) - logit(progress), lit(0.0))
    logit_gain = clamp(
        logit(progress) - logit(clamp(progress - col("gain"), 0.0, 1.0)), 0.3, 3.0
    )
    weeks_left = remaining / when(
        col("gain").isNull(), _DEFAULT_WEEKLY_LOGIT_GAIN
    ).otherwise(logit_gain)
    is_unfinished = (progress < 0.9).cast("double")
    features = [
        is_unfinished,
        remaining,
        weeks_left,
        remaining * _clamp_gain("gain"),
        remaining * _clamp_gain("earlier_gain"),
    ]
    fit = fit_linear_regression(
        train_df, features, actual, fallback=7 * ceil(weeks_left)
    )

    # Round to whole weeks, since crossing the threshold is only observed in a weekly report.
    predicted = greatest(rint(fit.prediction / 7) * 7, lit(0.0)).alias("predicted_days")
    predictions = halfway_df.filter(col("half_date") >= cutoff).select(
        *SERIES_KEY, "half_date", predicted, actual
    )
    median_days = lit(train_df.agg(median(actual)).first()[0]).cast("double")
    return _build_forecast(
        fit,
        predictions,
        _compute_error_metrics(
            predictions, actual, col("predicted_days"), baseline=median_days
        ),
    )


def predict_falling_behind(published: DataFrame, cutoff: date) -> Forecast:
    """Predict the probability that planting trails last year by ten points or more in two weeks, evaluated by ROC AUC."""
    progress = col("progress_pct")
    report_date = col("report_date")
    prev_year_pct = null_if_out_of_range("prev_year_pct")
    expanding_window = series_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    df = _with_momentum(
        readings(published).filter(col("activity") == "planting")
    ).select(
        *LOGICAL_KEY,
        progress,
        "gain",
        coalesce(
            last(prev_year_pct, ignorenulls=True).over(expanding_window), progress
        ).alias("last_year"),
        coalesce(_weekly_change(prev_year_pct), "gain").alias("last_year_gain"),
        _lead_by_days(difference(progress, prev_year_pct) <= -GAP_THRESHOLD, 14).alias(
            "fell_behind"
        ),
    )
    df = stage(df)

    last_year = col("last_year")
    # Project this year's and last year's progress two weeks ahead at the typical rate.
    projected, projected_last_year = (
        sigmoid(logit(pct) + 2 * _DEFAULT_WEEKLY_LOGIT_GAIN)
        for pct in (progress, last_year)
    )
    sqrt_slopes = [sqrt(pct * (1 - pct)) for pct in (progress, last_year)]
    features = [
        progress,
        progress - last_year,
        projected - projected_last_year,
        _clamp_gain("gain"),
        _clamp_gain("last_year_gain"),
        *sqrt_slopes,
    ]
    fallback_risk = sigmoid((projected_last_year - projected - GAP_THRESHOLD) * 30)
    fit = fit_logistic_regression(
        df.filter(report_date < cutoff - timedelta(14)),
        features,
        col("fell_behind"),
        fallback_risk,
    )

    predictions = df.filter(report_date >= cutoff).select(
        *LOGICAL_KEY, fit.prediction.alias("risk"), "fell_behind"
    )
    return _build_forecast(
        fit, predictions, _compute_roc_auc(predictions, col("fell_behind"), col("risk"))
    )


def _build_forecast(
    fit: FitResult, predictions: DataFrame, metrics: DataFrame
) -> Forecast:
    method = "fitted" if fit.examples else "rule of thumb"
    return Forecast(
        predictions,
        metrics.withColumns({"method": lit(method), "examples": lit(fit.examples)}),
    )


def _compute_error_metrics(
    predictions: DataFrame, actual: Column, predicted: Column, baseline: Column
) -> DataFrame:
    return predictions.agg(
        count(actual).alias("scored"),
        avg(F.abs(predicted - actual)).alias("model_error"),
        avg(F.abs(baseline - actual)).alias("baseline_error"),
    )


def _compute_roc_auc(predictions: DataFrame, label: Column, risk: Column) -> DataFrame:
    """Compute the exact ROC AUC: the probability that a positive has a higher risk than a negative. Ties count half."""

    def count_concordant_pairs(window: WindowSpec) -> Column:
        return col("hits") * (F.sum("misses").over(window) - col("misses")).cast(
            "double"
        )

    label_counts = predictions.groupBy(
        risk.alias("risk"), floor(risk * _RISK_BUCKETS).alias("step")
    ).agg(count_if(label).alias("hits"), count_if(~label).alias("misses"))
    ties = col("hits") * (col("misses") / 2)
    pair_counts = label_counts.withColumn(
        "wins",
        ties + count_concordant_pairs(Window.partitionBy("step").orderBy("risk")),
    )
    bucket_totals = pair_counts.groupBy("step").agg(
        *(F.sum(name).alias(name) for name in ("hits", "misses", "wins"))
    )
    return bucket_totals.withColumn(
        "wins", col("wins") + count_concordant_pairs(Window.orderBy("step"))
    ).agg(
        zeroifnull(F.sum("hits") + F.sum("misses")).alias("scored"),
        try_divide(try_divide(F.sum("wins"), F.sum("hits")), F.sum("misses")).alias(
            "area_under_roc"
        ),
    )
