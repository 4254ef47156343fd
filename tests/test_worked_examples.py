"""Test queries on small synthetic datasets that cover edge cases, with expected results calculated by hand."""

from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx

from fieldpace.functions.cells import parse_percentage
from fieldpace.operators.weights import solve_min_norm_weights
from fieldpace.queries import catalog
from tests.support.tables import (
    BASE_DATE,
    BASE_TIMESTAMP,
    make_arrow_table,
    make_block,
    evaluate_column_function,
    make_listing_page,
    make_record,
    make_sheet_cells,
    collect_tuples,
    make_weekly_series,
)
from tests.support.workbooks import make_workbook

TOTAL_ROW_FIELDS = {"state": "Total", "state_code": "", "is_total": True}


@pytest.fixture(scope="module")
def run(spark, vocabulary, tmp_path_factory):
    """Return a helper that runs a query on the given tables and built-in vocabulary and collects the named columns."""
    lookups = {
        name: getattr(vocabulary, name).toArrow()
        for name in ("crop_labels", "state_labels", "state_codes")
    }

    def run_query(name: str, columns: str, **tables: list[dict]) -> list[tuple]:
        data_dir = tmp_path_factory.mktemp(name)
        for table, rows in (
            lookups
            | {table: make_arrow_table(rows, table) for table, rows in tables.items()}
        ).items():
            pq.write_table(rows, data_dir / f"{table}.parquet")
        return collect_tuples(
            catalog.all_queries()[name](spark, str(data_dir)), *columns.split()
        )

    return run_query


def date_at_offset(number: int) -> date:
    return BASE_DATE + timedelta(number)


def make_record_on_day(number: int, progress_pct: float | None, **changes) -> dict:
    return make_record(
        report_date=date_at_offset(number), progress_pct=progress_pct, **changes
    )


def files(contents: dict[str, bytes], publisher_id: int = 1) -> list[dict]:
    return [
        {"publisher_id": publisher_id, "path": path, "content": data}
        for path, data in contents.items()
    ]


def make_report_url(name: str) -> str:
    return f"https://portal.example/2025/plantio-e-colheita-{name}/@@download/file"


def make_halfway_record(year: int, days: int, **changes) -> dict:
    return make_record(
        report_date=date(year, 1, 1) + timedelta(days),
        crop_season=f"{year}/{year % 100 + 1}",
        **changes,
    )


def make_harvest_record(
    number: int, prev_week_pct: float, progress_pct: float, **changes
) -> dict:
    return make_record_on_day(
        number, progress_pct, prev_week_pct=prev_week_pct, activity="harvest", **changes
    )


def test_scan_years_includes_all_years(run):
    raw_files = files(
        dict.fromkeys(
            ["1999/a.xlsx", "2027/b.xlsx", "2027/a.xlsx", "other/a.xlsx"], b"x"
        )
    )
    expected = [(1, "2027/a.xlsx"), (2, "2027/b.xlsx"), (3, "1999/a.xlsx")]
    assert run("scan_years", "ingest_rank path", raw_files=raw_files) == expected


def test_identical_workbooks(run):
    raw_files = files(
        dict.fromkeys(["a - x.xlsx", "a/x.XLSX", "~$x.xlsx", "x.pdf"], b"ab")
    )
    raw_files += files({"e.xlsx": b"", "f.xlsx": b""})
    raw_files += files({"g.xlsx": b"ba"}) + files({"a.xlsx": b"ab"}, publisher_id=2)
    assert run("identical_workbooks", "", raw_files=raw_files) == [
        (1, "a - x.xlsx", "a/x.XLSX", 2, 2)
    ]


def test_pending_archives(run):
    archives = [
        {"publisher_id": 1, "archive_year": year, "url": "u"}
        for year in (2020, 2021, 2022, 2024, 2025)
    ]
    raw_files = files(
        dict.fromkeys(
            ["2019/a.xlsx", "2020.zip", "2020/.a.XLSX", "2021.zip", "2022/sub/a.xlsx"],
            b"",
        )
    )
    assert run(
        "pending_archives",
        "year landed status",
        archive_catalog=archives,
        raw_files=raw_files,
    ) == [
        (2019, 1, "no_archive"),
        (2020, 1, "present"),
        (2021, 0, "unpack"),
        (2022, 0, "fetch"),
        (2023, 0, "no_archive"),
        (2024, 0, "fetch"),
        (2025, 0, "listing"),
        (2026, 0, "listing"),
    ]


def test_reconcile_ledger(run):
    body = '{"downloaded": {"moved": {"path": "old"}, "untimed": {"path": "gone"}, "shared": {"path": "a"}}}'
    tables = {
        "ledger_files": [{"publisher_id": 1, "body": body}],
        "downloads": [
            {
                "download_id": 1,
                "publisher_id": 1,
                "url": "moved",
                "path": "a",
                "downloaded_at": BASE_TIMESTAMP,
            }
        ],
        "raw_files": files({"a": b"", "old": b"123"}),
    }
    assert run(
        "reconcile_ledger", "path urls last_download size_bytes status", **tables
    ) == [
        ("a", 2, BASE_TIMESTAMP, 0, "matched"),
        ("gone", 1, None, None, "missing"),
        ("old", 0, None, 3, "unlogged"),
    ]


def test_distinct_links(run):
    url_variant_html = (
        '<a href="https://portal.example/2025/plantio-e-colheita-a/">later</a>'
    )
    pages = [
        make_listing_page(1, 0, "ba"),
        make_listing_page(1, 0, "ba"),
        make_listing_page(1, 1, None),
        make_listing_page(1, 2, None, html=url_variant_html),
        make_listing_page(2, 0, "a"),
    ]
    assert run(
        "distinct_links", "listing_id url page_no title sightings", listing_pages=pages
    ) == [
        (1, make_report_url("a"), 0, "a", 2),
        (1, make_report_url("b"), 0, "b", 1),
        (2, make_report_url("a"), 0, "a", 1),
    ]


def test_trace_reports(run):
    pages = [
        make_listing_page(1, 0, "abcdef"),
        make_listing_page(
            1, 1, None, html='<a href="/2025/plantio-e-colheita-g">a</a>'
        ),
    ]
    contents = {
        "0": make_workbook(make_block({"Acre": 0.1})),
        "a": make_workbook(make_block({"Acre": 0.2, "Pará": 0.2})),
    }
    contents |= {
        "b": make_workbook(make_block({"Pará": 0.3})),
        "c": make_workbook([["Nota"]]),
        "d": b"cut",
    }
    downloads = [
        {"download_id": n, "publisher_id": 1, "url": make_report_url(name)}
        for n, name in [(1, "e"), (1, "e"), (2, "g")]
    ]
    raw_files = files(
        {f"2025/{name}.xlsx": content for name, content in contents.items()}
    )
    tables = {"listing_pages": pages, "downloads": downloads, "raw_files": raw_files}
    actual = run("trace_reports", "url downloads records kept outcome", **tables)
    assert [row[1:] for row in actual] == [
        (0, 2, 1, "published"),
        (0, 1, 0, "superseded"),
        (0, 0, 0, "no_records"),
        (0, 0, 0, "unreadable"),
        (1, 0, 0, "lost"),
        (0, 0, 0, "not_fetched"),
        (1, 0, 0, "collision"),
    ]


def test_sheet_coverage(run):
    rows = make_block({"Acre": None, "2 estados": 0.5})
    cells = make_sheet_cells(rows) * 2 + make_sheet_cells(rows, "2025/copy.xlsx")
    cells += [
        cell | {"publisher_id": 2}
        for cell in make_sheet_cells(make_block({"Acre": 0.1}, date_at_offset(7)))
    ]
    assert run("sheet_coverage", "", sheet_cells=cells) == [
        ("soybeans", "planting", 5, 3, 2, BASE_DATE, date_at_offset(7))
    ]


def test_layout_drift(run):
    with_average = make_block({"Acre": "n/d", "Pará": "5%", "Bahia": 0.1})
    with_average[2] = ["Estado", None, None, None, "Média 5 anos"]
    cells = make_sheet_cells(with_average) + make_sheet_cells(
        make_block({"Acre": 0.1}), "2025/narrow.xlsx", width=4
    )
    cells += make_sheet_cells(
        make_block({"Acre": 0.1}), "2024/a.xlsx", width=None
    ) + make_sheet_cells([["Nota"]], "2024/b.xlsx", width=5)
    assert run("layout_drift", "", sheet_cells=cells) == [
        (1, "2024", 2, 1, 1, 0, 1, 0),
        (1, "2025", 2, 1, 1, 1, 3, 2),
    ]


def test_frequent_unknown_labels(run):
    labels = ["Common"] * 992 + [" Edge "] * 5 + ["Rare"] * 3 + ["Fonte:", "Acre"] * 10
    cells = make_sheet_cells(make_block({}) + [[label] for label in labels])
    expected = [("Common", approx(992, abs=1)), ("Edge", approx(5, abs=1))]
    assert run("frequent_unknown_labels", "", sheet_cells=cells) == expected


def test_suggest_state_labels(run):
    labels = ["Bahia", "Baxxa", "Baxxa", "Bxxxa", "Acr", "mato  grosso", "Paran"]
    assert run(
        "suggest_state_labels",
        "",
        sheet_cells=make_sheet_cells([[label] for label in labels]) * 2,
    ) == [
        ("Baxxa", "BA", 2, 2, 1),
        ("Paran", "PA", 1, 1, 1),
        ("mato  grosso", "MT", 0, 1, 1),
    ]


def test_parse_percentage_treats_two_parenthesized_notes_as_one_footnote(spark):
    assert evaluate_column_function(
        spark, parse_percentage, ["15% (1) (2)", "15% (a)* (b)", "15% (a)*"]
    ) == [0.15, 0.15, None]


def test_state_code_mismatches(run):
    rows = [
        make_record(row_idx=row_idx, state_code=code)
        for row_idx, code in enumerate(["ba", "mt", " BA", "xx", "", None])
    ]
    assert run(
        "state_code_mismatches",
        "row_idx code_name",
        parsed_records=[*rows, *rows, make_record(**TOTAL_ROW_FIELDS)],
    ) == [
        (1, "Mato Grosso"),
        (2, " BA"),
        (3, "xx"),
        (4, ""),
        (5, None),
    ]


def test_state_pivot(run):
    rows = [
        make_record_on_day(0, 0.2),
        make_record_on_day(0, 56.0, state="Baía", state_code="ba"),
        make_record_on_day(0, 0.3, **TOTAL_ROW_FIELDS),
        make_record_on_day(7, 0.1, state_code="XX"),
    ]
    assert run(
        "state_pivot", "report_date pct_ba pct_ac pct_total", published_progress=rows
    ) == [
        (BASE_DATE, 56.0, None, 0.3),
        (date_at_offset(7), None, None, None),
    ]


def test_total_vs_states(run):
    rows = [
        make_record_on_day(0, 0.25),
        make_record_on_day(0, 0.75, state="Acre"),
        make_record_on_day(0, 9.0, state="Pará"),
        make_record_on_day(0, 0.75, **TOTAL_ROW_FIELDS),
    ]
    rows += [
        make_record_on_day(7, 0.5),
        make_record_on_day(7, 0.49, **TOTAL_ROW_FIELDS),
        make_record_on_day(14, 1.0, **TOTAL_ROW_FIELDS),
        make_record_on_day(21, 1.01, **TOTAL_ROW_FIELDS),
    ]
    assert run(
        "total_vs_states",
        "report_date states min_pct max_pct mean_pct outside",
        published_progress=rows,
    ) == [
        (BASE_DATE, 2, 0.25, 0.75, 0.5, False),
        (date_at_offset(7), 1, 0.5, 0.5, 0.5, True),
        (date_at_offset(14), 0, None, None, None, False),
    ]


def test_publisher_bias(run):
    """For a chain of three publishers 0.2 apart, each iteration halves the error in the outer two bias estimates."""
    rows = [
        make_record_on_day(0, 0.1),
        make_record_on_day(0, 0.3, publisher_id=2),
        make_record_on_day(7, 0.5, publisher_id=2),
        make_record_on_day(7, 0.7, publisher_id=3),
    ]
    rows += [
        make_record_on_day(14, 0.9, publisher_id=4),
        make_record_on_day(14, 56.0),
        make_record_on_day(0, 0.9, **TOTAL_ROW_FIELDS),
        make_record_on_day(0, 0.1, publisher_id=2, **TOTAL_ROW_FIELDS),
    ]
    outer_bias = 0.2 * (1 - 2**-10)
    expected = [
        (1, 1, approx(-outer_bias)),
        (2, 2, approx(0)),
        (3, 1, approx(outer_bias)),
    ]
    assert run("publisher_bias", "", published_progress=rows) == expected


def test_implied_state_weights(run):
    progress_by_day = {
        0: (0.2, 0.6, 0.3),
        7: (0.4, 0.8, 0.5),
        14: (0.9, None, 0.1),
        21: (1.0, 1.0, 1.0),
    }
    rows = [
        make_record_on_day(n, value, **state_fields)
        for n in progress_by_day
        for value, state_fields in zip(
            progress_by_day[n], ({}, {"state": "Acre"}, TOTAL_ROW_FIELDS)
        )
    ]
    rows += [row | {"publisher_id": 2} for row in rows[:3]]
    assert run(
        "implied_state_weights",
        "publisher_id state reports weight rmse",
        published_progress=rows,
    ) == [
        (1, "Acre", 3, approx(0.25), approx(0)),
        (1, "Bahia", 3, approx(0.75), approx(0)),
    ]


def test_min_norm_weights_reach_brute_force_minimum():
    rng = np.random.default_rng(0)
    for _ in range(200):
        matrix = (rng.normal(size=(4, 4)) + rng.normal(size=(4, 1)))[
            :, rng.integers(0, 4, 5)
        ]
        norms = []
        for subset in (
            list(indices)
            for size in range(1, 6)
            for indices in combinations(range(5), size)
        ):
            first_col = matrix[:, subset[0]]
            other_cols = matrix[:, subset[1:]]
            coefficients = np.linalg.lstsq(other_cols - first_col[:, None], -first_col)[
                0
            ]
            if (coefficients >= 0).all() and coefficients.sum() <= 1:
                norms.append(
                    np.linalg.norm(
                        first_col * (1 - coefficients.sum()) + other_cols @ coefficients
                    )
                )
        weights = solve_min_norm_weights(matrix)
        assert weights.min() >= 0 and weights.sum() == approx(1)
        assert np.linalg.norm(matrix @ weights) == approx(min(norms), abs=1e-6)


def test_weekly_gains(run):
    rows = make_weekly_series([0.1, None, 56.0, 0.4, 0.3, 0.35, 0.4])
    assert run(
        "weekly_gains",
        "report_date days gain weekly_rate below_peak",
        published_progress=rows,
    ) == [
        (BASE_DATE, None, None, None, False),
        (date_at_offset(21), 21, 0.3, approx(0.1), False),
        (date_at_offset(28), 7, -0.1, approx(-0.1), True),
        (date_at_offset(35), 7, 0.05, approx(0.05), True),
        (date_at_offset(42), 7, 0.05, approx(0.05), False),
    ]


def test_prev_week_revisions(run):
    reported_by_day = {
        7: (0.3, 0.1000004),
        14: (None, 0.25),
        21: (0.5, 0.4),
        29: (0.6, 0.1),
        36: (0.7, 60.0),
    }
    rows = [
        make_record_on_day(0, 0.1),
        *(
            make_record_on_day(n, value, prev_week_pct=prev_week_pct)
            for n, (value, prev_week_pct) in reported_by_day.items()
        ),
    ]
    actual = run(
        "prev_week_revisions",
        "report_date first_pct revised_pct revision",
        published_progress=rows,
    )
    assert actual == [(date_at_offset(14), 0.3, 0.25, -0.05)]


def test_five_year_baseline(run):
    history = {
        -360: 1.0,
        -361: 0.2,
        -367: 0.4,
        -368: 1.0,
        -728: 56.0,
        -364 * 5: 0.6,
        -364 * 6: 1.0,
    }
    rows = [
        make_record_on_day(0, None, five_year_avg_pct=1.5),
        make_record_on_day(100, 0.1, five_year_avg_pct=0.0),
    ]
    rows += [
        make_record_on_day(n, value, crop_season="old") for n, value in history.items()
    ]
    actual = run(
        "five_year_baseline",
        "report_date years_used baseline average_filled",
        published_progress=rows,
    )
    assert actual[-2:] == [
        (BASE_DATE, 2, approx(0.45), approx(0.45)),
        (date_at_offset(100), 0, None, 0.0),
    ]


def test_pace_vs_average(run):
    values_by_state = {
        "A": (0.2, 0.3),
        "B": (0.7, 0.8),
        "C": (0.200001, 0.3),
        "D": (0.3, 0.2),
        "E": (0.3, None),
    }
    rows = [
        make_record_on_day(0, value, state=state, five_year_avg_pct=average)
        for state, (value, average) in values_by_state.items()
    ]
    rows[0]["prev_year_pct"], rows[1]["prev_year_pct"] = 0.5, 50.0
    assert run(
        "pace_vs_average", "state gap pace year_gap lag_rank", published_progress=rows
    ) == [
        ("A", -0.1, "behind", -0.3, 1),
        ("B", -0.1, "behind", None, 1),
        ("C", -0.099999, "on_pace", None, 3),
        ("D", 0.1, "ahead", None, 4),
    ]


def test_season_milestones(run):
    rows = (
        make_weekly_series([0.09, 0.5, 0.2, 90.0, 0.9])
        + make_weekly_series([0.25], state="Acre")
        + make_weekly_series([1.0], **TOTAL_ROW_FIELDS)
    )
    columns = "state readings date_10 date_25 date_50 date_75 date_90 duration_days"
    assert run("season_milestones", columns, published_progress=rows) == [
        ("Acre", 1, BASE_DATE, BASE_DATE, None, None, None, None),
        (
            "Bahia",
            4,
            date_at_offset(7),
            date_at_offset(7),
            date_at_offset(7),
            date_at_offset(28),
            date_at_offset(28),
            21,
        ),
    ]


def test_peak_harvest_weeks(run):
    rows = [
        make_harvest_record(0, 0.1, 0.3),
        make_harvest_record(14, 0.6, 0.8),
        make_harvest_record(21, 0.8, 9.0),
        make_harvest_record(0, 0.5, 0.5, state="Acre"),
    ]
    rows.append(make_record_on_day(0, 1.0, prev_week_pct=0.0))
    actual = run(
        "peak_harvest_weeks",
        "state peak_date peak_gain progress_pct",
        published_progress=rows,
    )
    assert actual == [("Bahia", BASE_DATE, 0.2, 0.3)]


def test_state_lead_lag(run):
    peaks = [
        (1, "Sergipe", 0),
        (1, "São Paulo", 28),
        (2, "Sergipe", 7),
        (2, "São Paulo", 0),
    ]
    peaks += [(3, "Sergipe", 0), (3, "São Paulo", 0), (4, "Acre", 0)]
    rows = [
        make_harvest_record(n, 0.1, 0.5, publisher_id=publisher, state=state)
        for publisher, state, n in peaks
    ]
    assert run("state_lead_lag", "", published_progress=rows) == [
        ("soybeans", "Sergipe", "São Paulo", 3, 7.0, 1, 1)
    ]


def test_late_planting(run):
    rows = [
        make_halfway_record(2021, 300),
        make_halfway_record(2022, 311),
        make_halfway_record(2023, 315),
        make_halfway_record(2024, 321),
    ]
    rows.append(make_record(crop_season="atual"))
    columns = "season_year half_day earlier usual_day delay_days is_late"
    assert run("late_planting", columns, published_progress=rows) == [
        (2023, 315, 2, 305.5, 9.5, False),
        (2024, 321, 3, 311, 10, True),
    ]


def test_planting_window_trend(run):
    rows = [
        make_halfway_record(2021, 300),
        make_halfway_record(2022, 290),
        make_halfway_record(2022, 320, publisher_id=2),
        make_halfway_record(2023, 310),
    ]
    rows += [
        make_halfway_record(year, 300, state="Acre", publisher_id=n)
        for n, year in enumerate((2021, 2022, 2022))
    ]
    assert run("planting_window_trend", "", published_progress=rows) == [
        ("soybeans", "Bahia", 4, 3, 305.0, 5.0)
    ]


def test_new_growing_states(run):
    rows = [
        make_halfway_record(2020, 9, **TOTAL_ROW_FIELDS),
        make_halfway_record(2021, 9),
        make_halfway_record(2021, 9, state="Acre", progress_pct=0.0),
    ]
    rows += [
        make_halfway_record(2023, 9, state="Acre", activity="harvest"),
        make_halfway_record(2024, 9, state="Acre"),
    ]
    rows += [make_halfway_record(2024, 9, publisher_id=2)]
    expected = [(1, "soybeans", "Acre", 2021, 2023, date(2023, 1, 10), 2)]
    assert run("new_growing_states", "", published_progress=rows) == expected


def test_stream_latest_progress(run):
    rows = [
        make_record_on_day(7, 0.1, path="a - x"),
        make_record_on_day(7, 0.2, path="a/x", row_idx=9),
        make_record_on_day(7, 0.3, path="a/x", row_idx=10),
    ]
    rows += [
        make_record_on_day(0, 0.9, path="a", loaded_at=BASE_TIMESTAMP + timedelta(400)),
        make_record_on_day(14, 56.0),
    ]
    assert run(
        "stream_latest_progress", "report_date progress_pct path", parsed_records=rows
    ) == [(date_at_offset(7), 0.2, "a/x")]


def test_stream_pace_alerts(run):
    readings = [(0, 0.200001), (7, 0.2), (14, 0.1), (14, 0.0), (21, -5.0)]
    rows = [
        make_record_on_day(
            n,
            value,
            five_year_avg_pct=0.3,
            row_idx=row_idx,
            loaded_at=BASE_TIMESTAMP - timedelta(row_idx),
        )
        for row_idx, (n, value) in enumerate(readings)
    ]
    actual = run(
        "stream_pace_alerts",
        "first_date last_date weeks_behind worst_gap raised_at",
        parsed_records=rows * 2,
    )
    assert actual == [
        (date_at_offset(7), date_at_offset(14), 2, -0.3, BASE_TIMESTAMP - timedelta(3))
    ]


def test_stream_load_counts(run):
    """Noon UTC on day 2 is day 3 in the session time zone. Reports from days -12 and -13 load with 14- and 15-day lags."""
    rows = [
        make_record_on_day(-12, 0.1, row_idx=1),
        make_record_on_day(-13, None, row_idx=2),
        make_record_on_day(0, 0.1, loaded_at=BASE_TIMESTAMP + timedelta(hours=12)),
    ]
    assert run("stream_load_counts", "", parsed_records=rows * 2) == [
        (1, date_at_offset(2), 2, 1, 1, 15),
        (1, date_at_offset(3), 1, 0, 0, 3),
    ]


def test_stream_new_links(run):
    earlier = BASE_TIMESTAMP - timedelta(1)
    later = BASE_TIMESTAMP + timedelta(1)
    earliest_page = make_listing_page(
        9,
        60,
        None,
        html='<a href="/2025/plantio-e-colheita-a">first</a>',
        fetched_at=earlier,
    )
    pages = [
        make_listing_page(1, 0, "ab"),
        earliest_page,
        make_listing_page(2, 0, None, fetched_at=later),
    ]
    assert run("stream_new_links", "", listing_pages=pages) == [
        (1, make_report_url("a"), "first", earlier, BASE_TIMESTAMP),
        (1, make_report_url("b"), "b", BASE_TIMESTAMP, BASE_TIMESTAMP),
    ]


def test_detect_layout_matches_average_header_by_two_substrings_within_sheet_width(run):
    rows = [
        [" ESTADO ", 2025, " ", "Média 5 anos "],
        ["Unidade da Federacão", "Média"],
        ["Estado", "Dia", "do ano"],
        ["Estado", None, None, None, None, "Média 5 anos"],
        ["Unidade  da Federação", "Média 5 anos"],
        [None, "Estado"],
    ]
    assert run(
        "detect_layout",
        "row_idx header_text has_average",
        sheet_cells=make_sheet_cells(rows) * 2,
    ) == [
        (1, "ESTADO Média 5 anos", True),
        (2, "Unidade da Federacão Média", False),
        (3, "Estado Dia do ano", True),
        (4, "Estado", False),
    ]


def test_week_bounds_uses_rightmost_date_cell_as_week_end(run):
    rows = [
        [date_at_offset(50), date_at_offset(7), None, date_at_offset(0)],
        [
            None,
            date_at_offset(0),
            date_at_offset(3),
            "2025-01-01",
            45_000,
            date_at_offset(9),
        ],
        [date_at_offset(1), "2025-01-01"],
    ]
    actual = run(
        "week_bounds",
        "row_idx dates report_date week_start week_end is_greatest",
        sheet_cells=make_sheet_cells(rows) * 2,
    )
    assert actual == [
        (
            1,
            [date_at_offset(7), date_at_offset(0)],
            date_at_offset(0),
            date_at_offset(-6),
            date_at_offset(0),
            False,
        ),
        (
            2,
            [date_at_offset(0), date_at_offset(3)],
            date_at_offset(3),
            date_at_offset(-3),
            date_at_offset(3),
            True,
        ),
    ]


def test_fold_labels_normalizes_case_whitespace_and_accents(run):
    labels = [
        "Feijão 1ª",
        "Feijão 1ª",
        " FEIJAO\N{NO-BREAK SPACE} 1a",
        "Feija\N{COMBINING TILDE}o 1ª",
        " ",
        7,
    ]
    cells = make_sheet_cells([[label, "Soja"] for label in labels]) * 2
    assert run("fold_labels", "label folded cells spellings", sheet_cells=cells) == [
        (" ", "", 1, 1),
        (labels[2], "feijao 1a", 1, 3),
        (labels[3], "feijao 1a", 1, 3),
        (labels[0], "feijao 1a", 2, 3),
    ]


def test_report_families_groups_transitively_by_shared_keys_per_publisher(run):
    days = {"b": [0, 1], "c": [1, 2], "Z": [2], "d": [3, 3]}
    rows = [
        make_record_on_day(number, 0.1 * i, path=path, row_idx=i)
        for path in days
        for i, number in enumerate(days[path], 1)
    ]
    rows += [
        make_record_on_day(0, 0.1, path="A", publisher_id=2),
        make_record_on_day(0, 0.1, path="B", crop_season="2025/2026"),
    ]
    assert run(
        "report_families",
        "publisher_id path family_path family_size",
        parsed_records=rows,
    ) == [
        (1, "B", "B", 1),
        (1, "Z", "Z", 3),
        (1, "b", "Z", 3),
        (1, "c", "Z", 3),
        (1, "d", "d", 1),
        (2, "A", "A", 1),
    ]
