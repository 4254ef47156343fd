"""Learned models: accuracy on held-out reports, and no use of the future."""

from datetime import date, timedelta
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col

from fieldpace.concurrency import run_concurrently
from fieldpace.models import forecasts, linear
from fieldpace.models.shapes import SHAPE_FEATURES, cluster_shapes
from fieldpace.models.suspects import suspect_values
from fieldpace.queries import catalog, learned
from fieldpace.queries.learned import CUTOFF
from fieldpace.schemas import LOGICAL_KEY, SERIES_KEY
from fieldpace.sources.tables import read_table
from tests.support.comparison import run_sql
from tests.support.tables import dicts, make_df, collect_tuples, make_weekly_series

FORECASTS = {
    forecasts.forecast_next_week: (LOGICAL_KEY, "predicted_pct"),
    forecasts.forecast_finish_date: (SERIES_KEY, "predicted_days"),
    forecasts.predict_falling_behind: (LOGICAL_KEY, "risk"),
}


@pytest.fixture(scope="module")
def readings(data_dir):
    return run_sql(catalog.sql("readings"), data_dir).to_pandas()


@pytest.fixture(scope="module")
def milestones(data_dir):
    return run_sql(catalog.sql("season_milestones"), data_dir).to_pandas(
        date_as_object=False
    )


@pytest.fixture(scope="module")
def results(spark, data_dir, tmp_path_factory):
    """Each forecast's predictions and its reported scores."""

    def run(forecast, output):
        predictions = (
            getattr(learned, forecast.__name__)(spark, data_dir, output)
            .toArrow()
            .to_pandas()
        )
        return (
            predictions,
            spark.read.parquet(*map(str, output.glob("reports/*"))).first(),
        )

    runs = (
        partial(run, forecast, tmp_path_factory.mktemp("forecast"))
        for forecast in FORECASTS
    )
    return dict(zip(FORECASTS, run_concurrently(spark, *runs)))


def join_future_readings(rows, readings, days):
    later = readings.assign(report_date=readings.report_date - timedelta(days))
    return rows.merge(later, "left", LOGICAL_KEY, suffixes=("_now", ""))


def test_next_week_beats_predicting_no_change(results, readings):
    predictions, scores = results[forecasts.forecast_next_week]
    rows = join_future_readings(predictions, readings, 7)
    assert (
        len(rows) == (readings.report_date >= CUTOFF).sum()
        and rows.predicted_pct.between(0, 1).all()
    )
    assert rows.actual_pct.equals(rows.progress_pct)
    errors = [
        (rows[guess] - rows.actual_pct).abs().mean()
        for guess in ("predicted_pct", "progress_pct_now")
    ]
    assert [scores.model_error, scores.baseline_error] == pytest.approx(errors)
    assert errors[0] < 0.25 * errors[1]


def test_finish_dates_beat_the_median(results, milestones):
    predictions, scores = results[forecasts.forecast_finish_date]
    milestones = milestones.assign(
        days=(milestones.date_90 - milestones.date_50).dt.days
    )
    rows = predictions.merge(milestones, on=SERIES_KEY)
    assert (
        len(rows) == (milestones.date_50 >= str(CUTOFF)).sum()
        and (rows.predicted_days >= 0).all()
    )
    assert rows.actual_days.equals(rows.days)
    median = milestones.days[milestones.date_90 < str(CUTOFF)].median()
    errors = [
        (guess - rows.actual_days).abs().mean()
        for guess in (rows.predicted_days, median)
    ]
    assert [scores.model_error, scores.baseline_error] == pytest.approx(errors)
    assert errors[0] < 0.75 * errors[1]


def test_risks_rank_the_plantings_that_fell_behind(results, readings):
    predictions, scores = results[forecasts.predict_falling_behind]
    rows = join_future_readings(predictions, readings, 14)
    assert (
        len(rows)
        == ((readings.report_date >= CUTOFF) & (readings.activity == "planting")).sum()
    )
    assert rows.risk.between(0, 1).all() and rows.fell_behind.notna().equals(
        rows.prev_year_pct.between(0, 1)
    )
    known = rows[rows.fell_behind.notna()]
    behind = (known.progress_pct - known.prev_year_pct).round(6) <= -0.1
    assert (known.fell_behind == behind).all()
    area = (
        np.sign(
            known.risk[behind].to_numpy()[:, None] - known.risk[~behind].to_numpy()
        ).mean()
        + 1
    ) / 2
    assert area > 0.93 and scores.area_under_roc == pytest.approx(area, abs=1e-9)


@pytest.mark.parametrize("forecast", FORECASTS)
def test_later_reports_change_no_prediction(spark, data_dir, results, forecast):
    key, prediction = FORECASTS[forecast]
    until_march = read_table(spark, data_dir, "published_progress").where(
        col("report_date") < date(2026, 3, 1)
    )
    early = forecast(until_march, CUTOFF).predictions.toArrow().to_pandas()
    both = early.merge(results[forecast][0], on=key)
    assert len(both) == len(early) > 0
    assert both[f"{prediction}_x"].tolist() == pytest.approx(
        both[f"{prediction}_y"].tolist(), abs=1e-8
    )


@pytest.mark.parametrize("forecast", FORECASTS)
def test_forecasts_need_no_history(spark, forecast):
    rows = make_weekly_series(
        [0.0, 0.3, None, 56.0, 1.0, 0.2], start=CUTOFF
    ) + make_weekly_series([0.6], start=CUTOFF, state="Acre")
    predictions, scores = map(
        dicts, forecast(make_df(spark, rows, "published_progress"), CUTOFF)
    )
    assert predictions and all(
        0 <= row[FORECASTS[forecast][1]] < 100 for row in predictions
    )
    assert (scores[0]["method"], scores[0]["examples"]) == ("rule of thumb", 0)


def test_two_slow_seasons_are_enough_to_learn_from(spark):
    rows = []
    for year in (2025, 2026):
        season = {"start": date(year, 2, 1), "crop_season": str(year)}
        rows += make_weekly_series([0.5] * 20 + [0.9], **season) + make_weekly_series(
            [0.8] * 12 + [0.9], state="Acre", **season
        )
    predictions, scores = forecasts.forecast_finish_date(
        make_df(spark, rows, "published_progress"), CUTOFF
    )
    assert collect_tuples(predictions, "state", "predicted_days") == [
        ("Acre", 84),
        ("Bahia", 140),
    ]
    assert collect_tuples(scores, "method", "examples") == [("fitted", 2)]


@pytest.mark.parametrize("forecast", FORECASTS)
def test_history_without_any_noise_still_gives_finite_forecasts(spark, forecast):
    rows = [
        row
        for publisher in range(20)
        for year in (2025, 2026)
        for row in make_weekly_series(
            [0.2, 0.5, 0.8, 1.0, 1.0] if publisher % 2 else [0.5, 0.6, 0.7, 0.8, 0.9],
            start=date(year, 3, 1),
            publisher_id=publisher,
            crop_season=str(year),
            prev_year_pct=1.0,
        )
    ]
    predictions, scores = forecast(make_df(spark, rows, "published_progress"), CUTOFF)
    assert all(0 <= row[FORECASTS[forecast][1]] < 100 for row in dicts(predictions))
    [score] = dicts(scores)
    assert score.get("model_error", 0) < 0.01 and score.get("area_under_roc", 1) == 1


def test_shape_clusters_are_tight_and_stable(spark, data_dir, milestones, tmp_path):
    rows = (
        learned.cluster_season_shapes(spark, data_dir, tmp_path).toArrow().to_pandas()
    )
    shapes = rows[SHAPE_FEATURES].to_numpy()
    centres = rows.groupby("cluster")[SHAPE_FEATURES].mean().to_numpy()
    distances = ((shapes[:, None] - centres) ** 2).sum(axis=2)
    assert len(rows) == milestones.date_90.count() and sorted(set(rows.cluster)) == [
        0,
        1,
        2,
        3,
        4,
    ]
    assert (distances.argmin(axis=1) == rows.cluster).all()
    assert (
        distances.min(axis=1).sum() < 0.5 * ((shapes - shapes.mean(axis=0)) ** 2).sum()
    )
    reported = collect_tuples(
        spark.read.parquet(f"{tmp_path}/reports/season_shapes.parquet"),
        "cluster",
        *SHAPE_FEATURES,
    )
    assert np.array(reported)[:, 1:] == pytest.approx(centres)


def test_few_shapes_get_a_cluster_each(spark):
    shapes = {"A": [1.0], "B": [0.95], "C": [0.1, 0.9], "unfinished": [0.5]}
    rows = [
        row
        for state, values in shapes.items()
        for row in make_weekly_series(values, state=state)
    ]
    clustered = cluster_shapes(make_df(spark, rows, "published_progress")).series
    assert collect_tuples(clustered, "state", "cluster") == [
        ("A", 0),
        ("B", 0),
        ("C", 1),
    ]
    assert cluster_shapes(make_df(spark, [], "published_progress")).series.count() == 0


def test_planted_misprints_are_found_and_their_neighbours_left_alone(spark, readings):
    # The misprints are made up for the test.
    rows = readings.copy()
    planted = (
        rows[rows.progress_pct.between(0.6, 0.9)]
        .groupby(SERIES_KEY)
        .head(1)
        .sample(60, random_state=1)
        .index
    )
    rows.loc[planted[:30], "progress_pct"] /= 100
    rows.loc[planted[30:], "progress_pct"] -= 0.5
    suspects = suspect_values(spark.createDataFrame(rows)).toArrow().to_pandas()
    flagged = rows.reset_index().merge(suspects, on=LOGICAL_KEY).set_index("index")
    assert suspects.sort_values("review_rank").score.is_monotonic_decreasing
    assert planted.isin(flagged.index).mean() >= 0.9
    assert flagged.index.isin(planted).mean() >= 0.7
    assert (
        flagged.likely_cause[flagged.index.isin(planted[:30])] == "decimal_shift"
    ).mean() >= 0.8


def test_features_are_never_held_for_training(spark, monkeypatch):
    def noting_plan(learner, examples):
        plans.append(examples._jdf.queryExecution().optimizedPlan().toString())
        return fit(learner, examples)

    plans = []
    fit = linear.GeneralizedLinearRegression.fit
    x = col("id").cast("double")
    monkeypatch.setattr(linear.GeneralizedLinearRegression, "fit", noting_plan)
    line = linear.fit_linear_regression(spark.range(100), [x], 2 * x + 1, fallback=x)
    [plan] = plans
    assert "InMemoryRelation" not in plan
    assert spark.range(50, 51).select(line.prediction).first()[0] == pytest.approx(101)
