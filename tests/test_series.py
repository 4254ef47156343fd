"""Boundary tests for the weekly time series rules, using small synthetic series."""

from datetime import date, timedelta

import pytest

from fieldpace.operators import consensus, repairs, seasons, series
from tests.support.tables import (
    BASE_DATE,
    make_df,
    make_record,
    collect_tuples,
    make_weekly_series,
)


@pytest.fixture
def published(spark):
    return lambda rows: make_df(spark, rows, "published_progress")


def make_records_by_day(
    progress_by_day: dict[int, float | None], **overrides
) -> list[dict]:
    return [
        make_record(
            report_date=BASE_DATE + timedelta(day), progress_pct=value, **overrides
        )
        for day, value in progress_by_day.items()
    ]


def test_missing_weeks_reports_gaps_over_ten_days(published):
    gaps = series.missing_weeks(
        published(make_records_by_day({0: 0.1, 10: None, 21: 0.2, 39: 0.3}))
    )
    assert collect_tuples(gaps, "gap_days", "missing_weeks") == [(11, 1), (18, 2)]


def test_daily_values_interpolate_gaps_up_to_four_weeks(published):
    daily_rows = collect_tuples(
        series.daily_values(
            published(make_records_by_day({0: 0.56, 3: 56.0, 28: 0.0, 57: 1.0}))
        ),
        "day",
        "progress_pct",
    )
    assert [(day - BASE_DATE).days for day, _ in daily_rows] == [*range(29), 57]
    assert daily_rows[3][1] == pytest.approx(0.5)


def test_months_without_readings_are_forward_filled(published):
    month_ends = series.month_ends(
        published(make_records_by_day({0: 0.1, 29: 0.2, 61: 0.3}))
    )
    assert collect_tuples(month_ends, "month_end", "progress_pct", "age_days") == [
        (date(2025, 11, 30), 0.2, 0),
        (date(2025, 12, 31), 0.2, 31),
        (date(2026, 1, 31), 0.3, 30),
    ]


def test_gain_of_exactly_two_percentage_points_ends_stall(published):
    stalls = series.find_stalled_plantings(
        published(
            make_weekly_series(
                [0.04, 0.05, 0.06, 0.05, 0.07, 0.08, 0.28, 0.3, 0.3, 0.31, 0.32]
            )
        )
    )
    assert collect_tuples(stalls, "start_pct", "end_pct", "steps") == [
        (0.05, 0.05, 2),
        (0.3, 0.32, 3),
    ]


def test_long_and_one_day_overlaps_are_each_found_once(published):
    periods = {
        "corn_1": (0, 400),
        "rice": (5, 300),
        "soybeans": (400, 410),
        "wheat": (411, 420),
    }
    rows = [
        row
        for crop, (start, end) in periods.items()
        for row in make_records_by_day({start: 0.1, end: 0.9}, crop=crop)
    ]
    overlaps = collect_tuples(
        seasons.fieldwork_overlaps(published(rows)), "crop_a", "crop_b", "overlap_days"
    )
    assert overlaps == [("corn_1", "rice", 296), ("corn_1", "soybeans", 1)]


def test_consensus_median_handles_ties(published):
    values_by_state = {
        "A": [0.1],
        "B": [0.1, 0.1, 0.4, 1.0],
        "C": [0.1, 0.2, 0.2, 0.9],
        "D": [0.3, 0.3, 0.9],
    }
    rows = [
        make_record(state=state, publisher_id=publisher_id, progress_pct=value)
        for state in values_by_state
        for publisher_id, value in enumerate(values_by_state[state])
    ]
    medians = collect_tuples(
        consensus.topic_consensus(published(rows)), "state", "median_pct"
    )
    assert medians == [("A", 0.1), ("B", 0.25), ("C", 0.2), ("D", 0.3)]


def test_nonstandard_season_labels_map_to_standard_series(published):
    labels = {
        0: "2025/26",
        7: "2025/2026",
        14: "atual",
        200: "2026-2026",
        400: "2025/2030",
    }
    table = published(
        [
            row
            for day, label in labels.items()
            for row in make_records_by_day({day: day / 500}, crop_season=label)
        ]
    )
    assert collect_tuples(
        repairs.find_nonstandard_season_labels(table),
        "crop_season",
        "standard_season",
        "basis",
    ) == [
        ("2025/2026", "2025/26", "rewritten"),
        ("2025/2030", None, "unresolved"),
        ("2026-2026", "2026", "rewritten"),
        ("atual", "2025/26", "neighbours"),
    ]
    assert collect_tuples(
        repairs.dropped_series(table), "crop_season", "silent_days"
    ) == [("2025/26", 386), ("2026", 200)]


def test_readings_are_recovered_from_the_next_report(published):
    recovered = repairs.recover_missing_readings(
        published(
            make_records_by_day(
                {0: 0.1, 6: 56.0, 14: 0.3, 35: 0.6, 42: 0.7}, prev_week_pct=0.2
            )
        )
    )
    assert collect_tuples(recovered, "report_date", "reason") == [
        (BASE_DATE + timedelta(6), "unusable_value"),
        (BASE_DATE + timedelta(28), "missing_report"),
    ]


def test_week_with_nonstandard_season_label_is_not_missing(published):
    rows = make_records_by_day({0: 0.1, 14: 0.3, 28: 0.5}, prev_week_pct=0.2)
    rows += make_records_by_day(
        {7: 0.2}, crop_season="2025/2026"
    ) + make_records_by_day({21: None}, crop_season="atual")
    assert collect_tuples(
        repairs.recover_missing_readings(published(rows)),
        "report_date",
        "crop_season",
        "reason",
    ) == [(BASE_DATE + timedelta(21), "2025/26", "unusable_value")]


def test_trailing_invalid_values_do_not_mark_series_as_dropped(published):
    rows = make_records_by_day(
        {0: 0.1, 7: None, 14: 56.0, 21: None}
    ) + make_records_by_day({0: 0.1, 7: None}, state="Acre")
    assert collect_tuples(
        repairs.dropped_series(published(rows)), "state", "reached_pct", "silent_days"
    ) == [("Acre", 0.1, 14)]


def test_repair_table_normalizes_season_labels_and_recovers_readings(published):
    rows = make_records_by_day(
        {0: 56.0, 21: 0.4}, prev_week_pct=0.3
    ) + make_records_by_day({49: 0.1}, crop_season="2026")
    rows += make_records_by_day(
        {10: 0.2, 21: 0.9, 35: 0.5, 77: 0.2, 78: 0.3},
        crop_season="atual",
        prev_week_pct=0.15,
    )
    table, counts = repairs.repair_table(published(rows))
    actual = collect_tuples(
        table, "report_date", "crop_season", "old_season", "progress_pct", "recovered"
    )
    assert [((day - BASE_DATE).days, *rest) for day, *rest in actual] == [
        (0, "2025/26", None, 0.15, True),
        (10, "2025/26", "atual", 0.2, False),
        (14, "2025/26", None, 0.3, True),
        (21, "2025/26", None, 0.4, False),
        (28, "2025/26", None, 0.15, True),
        (35, "2025/26", "atual", 0.5, False),
        (49, "2026", None, 0.1, False),
        (70, "2026", None, 0.15, True),
        (77, "2026", "atual", 0.2, False),
        (78, "atual", None, 0.3, False),
    ]
    assert collect_tuples(counts) == [(3, 1, 1, 3, 1)]
