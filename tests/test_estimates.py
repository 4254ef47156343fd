"""Tests comparing curve fits, approximate quantiles and similarity searches with brute-force results."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from fieldpace.operators.analogs import analog_seasons
from fieldpace.operators.curves import fit_logistic_curves, enforce_monotonicity
from fieldpace.operators.similar_sheets import choose_lsh_params, find_similar_sheets
from fieldpace.queries import catalog, published, series, sheets
from fieldpace.schemas import SERIES_KEY
from tests.support.comparison import run_sql
from tests.support.tables import (
    dicts,
    make_df,
    make_record,
    make_sheet_cells,
    collect_tuples,
    make_weekly_series,
)


def s_curve(days, midpoint, rate):
    return 0.5 + 0.5 * np.tanh(rate * (days - midpoint) / 2)


def test_enforce_monotonicity_pools_decreases_and_ignores_invalid_values(spark):
    values_by_state = {
        "A": [0.2, 0.5, None, 56.0, 0.3],
        "B": [0.4, 0.6, 0.5, 0.0],
        "C": [0.7],
    }
    rows = [
        row
        for state, values in values_by_state.items()
        for row in make_weekly_series(values, state=state)
    ]
    repaired = collect_tuples(
        enforce_monotonicity(make_df(spark, rows, "published_progress")),
        "state",
        "report_date",
        "repaired_pct",
    )
    assert [value for *_, value in repaired] == pytest.approx(
        [0.2, 0.4, 0.4, *[0.375] * 4, 0.7]
    )


def test_logistic_fit_recovers_parameters_and_is_finite_for_degenerate_series(spark):
    values_by_state = {
        "exact": s_curve(7 * np.arange(15), 40, 0.12).tolist(),
        "flat": [0.3] * 8,
        "falling": [0.9, 0.8, 0.6, 0.4, 0.2, 0.1],
        "too short": [0.1, 0.3, 0.5, 0.7, 0.9, None],
        "too sudden": [0.0, 0.05, 0.4, 0.6, 0.95, 1.0],
    }
    rows = [
        row
        for state, values in values_by_state.items()
        for row in make_weekly_series(values, state=state)
    ]
    fits = collect_tuples(
        fit_logistic_curves(make_df(spark, rows, "published_progress")),
        "state",
        "midpoint_day",
        "rate",
        "rmse",
    )
    exact_fit, decreasing_fit, flat_fit = fits
    assert exact_fit[1:] == pytest.approx((40, 0.12, 0), abs=1e-3)
    assert (
        decreasing_fit[3] < np.std(values_by_state["falling"]) + 0.005
        and flat_fit[3] < 0.005
    )
    assert all(np.isfinite(midpoint) and rate > 0 for _, midpoint, rate, _ in fits)


def test_fitted_curves_are_as_accurate_as_grid_search(spark, data_dir):
    readings = (
        run_sql(catalog.sql("readings"), data_dir).to_pandas().groupby(SERIES_KEY)
    )
    midpoints = np.arange(-20, 160, 2.0)[:, None, None]
    rates = np.geomspace(0.01, 1, 30)[None, :, None]
    fits = dicts(series.fit_progress_curves(spark, data_dir))
    is_fittable = readings.progress_pct.agg(
        lambda p: len(p) >= 6 and p.between(0.05, 0.95, "neither").sum() >= 3
    )
    assert len(fits) == is_fittable.sum()
    for fit in fits:
        points = readings.get_group(tuple(fit[name] for name in SERIES_KEY))
        days = np.array([(day - fit["first_date"]).days for day in points.report_date])
        values = points.progress_pct.to_numpy()
        assert (days.min(), len(days)) == (0, fit["readings"])
        assert fit["rmse"] == pytest.approx(
            np.sqrt(
                np.mean((s_curve(days, fit["midpoint_day"], fit["rate"]) - values) ** 2)
            )
        )
        assert (
            fit["rmse"]
            <= np.sqrt(
                ((s_curve(days, midpoints, rates) - values) ** 2).mean(axis=2).min()
            )
            + 0.001
        )


def test_percentile_bands_are_within_rank_error(spark, data_dir):
    statement = """SELECT crop, activity, state, weekofyear(report_date), list(progress_pct) FROM published_progress
                   WHERE NOT is_total AND progress_pct BETWEEN 0 AND 1 GROUP BY ALL"""
    groups = {
        tuple(key): np.array(values)
        for *key, values in map(dict.values, run_sql(statement, data_dir).to_pylist())
    }
    bands = collect_tuples(published.progress_bands(spark, data_dir))
    assert len(bands) == len(groups)
    for *key, size, p10, p50, p90 in bands:
        values = groups[tuple(key)]
        assert size == len(values) and p10 <= p50 <= p90
        for quantile, estimate in ((0.1, p10), (0.5, p50), (0.9, p90)):
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.01) * size + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * size - 1


def test_finds_near_duplicate_sheets_with_exact_similarity(spark, data_dir):
    expected = {
        tuple(row.values())
        for row in run_sql(catalog.sql("all_similar_sheets"), data_dir).to_pylist()
    }
    actual = collect_tuples(sheets.near_duplicate_sheets(spark, data_dir))
    assert len(actual) == len(set(actual)) >= 0.95 * len(expected) > 0
    assert {pair for pair in expected if pair[3] == 1} <= set(actual) <= expected


@pytest.mark.parametrize("sheet_count", [0, 500, 10**6, 10**10])
def test_lsh_params_keep_recall_high_and_false_positives_linear(sheet_count):
    num_bands, hashes_per_band = choose_lsh_params(sheet_count)
    assert 1 - (1 - 0.8**hashes_per_band) ** num_bands > 0.999
    assert sheet_count * 0.2**hashes_per_band <= 1


def test_exact_duplicates_match_each_other_and_near_duplicates(spark):
    rows = [[number] for number in range(9)]
    rows_by_path = {
        "b": rows,
        "c": rows,
        "a": [*rows[:8], ["x"]],
        "far": [*rows[:7], ["y"], ["z"]],
    }
    cells = [
        cell
        for path, sheet_rows in rows_by_path.items()
        for cell in make_sheet_cells(sheet_rows, path)
    ]
    cells += [cell | {"publisher_id": 2} for cell in make_sheet_cells(rows)] + [
        cells[0] | {"path": path, "cell": None} for path in "de"
    ]
    pairs_df = find_similar_sheets(
        make_df(spark, cells + cells[:5], "sheet_cells"),
        rows_per_piece=4,
        sheets_per_slice=1,
    )
    assert collect_tuples(pairs_df) == [
        (1, "a", "b", 0.8),
        (1, "a", "c", 0.8),
        (1, "b", "c", 1.0),
    ]


def test_analogs_are_exact_nearest_neighbors_among_earlier_seasons(spark):
    rng = np.random.default_rng(5)
    profiles = {
        (publisher, f"{year}/x"): 250
        + rng.integers(7)
        + 7 * np.cumsum(rng.integers(1, 4, 5))
        for publisher in range(150)
        for year in (2022, 2023, 2024)
    }
    profiles |= {
        (publisher, "2023/x"): profiles[0, "2022/x"] for publisher in range(200, 400)
    }
    profiles |= {
        (0, "2021"): profiles[0, "2022/x"],
        (0, "2025"): profiles[0, "2022/x"] + 700,
    }
    rows = [
        make_record(
            publisher_id=publisher,
            crop_season=season,
            report_date=date(int(season[:4]), 1, 1) + timedelta(int(day)),
            progress_pct=milestone,
        )
        for (publisher, season), days in profiles.items()
        for day, milestone in zip(days, (0.1, 0.25, 0.5, 0.75, 0.9))
    ]
    rows += make_weekly_series([0.1, 1.0], crop_season="atual") + make_weekly_series(
        [0.1, 0.8], crop_season="2020"
    )

    neighbors = defaultdict(list)
    analogs_df = analog_seasons(
        make_df(spark, rows, "published_progress"), slab_size=16
    )
    for row in sorted(dicts(analogs_df), key=lambda row: row["analog_rank"]):
        key, other_key = (row["publisher_id"], row["crop_season"]), (
            row["analog_publisher_id"],
            row["analog_season"],
        )
        assert (
            other_key[1][:4] < key[1][:4]
            and other_key not in neighbors[key]
            and row["analog_rank"] == len(neighbors[key]) + 1
        )
        assert row["distance"] == pytest.approx(
            np.linalg.norm(profiles[key] - profiles[other_key])
        )
        neighbors[key].append(other_key)
    for key, days in profiles.items():
        distances = {
            other_key: np.linalg.norm(days - other_days)
            for other_key, other_days in profiles.items()
            if other_key[1][:4] < key[1][:4]
        }
        assert [distances[other_key] for other_key in neighbors[key]] == sorted(
            distances.values()
        )[:3]
