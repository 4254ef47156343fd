"""Tests for parsing sheet cells into records, using synthetic sheets."""

import random
import re
from datetime import date, timedelta

import pytest

from fieldpace.operators import sheet_reports
from fieldpace.operators.blocks import (
    forward_fill_context,
    findings_of,
    interpret_rows,
    records_of,
)
from fieldpace.operators.rows import assemble_rows, classify_rows, get_sheet_widths
from fieldpace.operators.sections import split_long_sheets
from fieldpace.queries import catalog
from fieldpace.schemas import MEASURE_NAMES
from fieldpace.sources.tables import read_table
from tests.support.comparison import assert_same_rows, run_sql
from tests.support.tables import (
    BASE_DATE,
    make_block,
    dicts,
    make_df,
    make_sheet_cells,
    collect_tuples,
)

DATES = [None, date(2026, 11, 2), date(2025, 10, 25), BASE_DATE]
BULLETIN = [
    ["Boletim semanal"],
    ["Soja - Safra 2025/26"],
    ["Semeadura"],
    ["Estado", "Semana até", None, None, "Média 5 anos"],
    [None, 2024, 2025],
    DATES,
    ["Mato Grosso", 0.79, 0.6, 0.8, 0.75],
    ["Rio G. do Sul", "-", "0,5% **", "15% (1)", 0.1],
    ["Atlantis", 0.1, 0.1, 0.1, 0.1],
    ["12 estados", 0.53, 0.34, 0.47, 0.54],
    ["MATO GROSSO", 0.79, "n/d", 0.99, 0.75],
    ["Trigo - Safra 2025"],
    ["Bahia", 0.2, 0.2, 0.2],
    ["Colheita *"],
    ["Unidade da Federação"],
    DATES,
    ["Paraná", 0.9, 0.7, 1, 0.88],
    ["Goiás"],
    ["Fonte:"],
    [None, "Banana - Safra 2025"],
    ["Semeadura"],
    ["Estado"],
    [None, None, None, BASE_DATE],
    ["Ceará", 0.1, 0.2, 0.3],
]


def interpret_cells(spark, vocabulary, cells, on_unknown_crop="carry"):
    return interpret_rows(
        get_sheet_widths(make_df(spark, cells, "sheet_cells")),
        vocabulary,
        on_unknown_crop,
    )


@pytest.fixture(scope="module")
def bulletin(spark, vocabulary):
    return interpret_cells(
        spark, vocabulary, make_sheet_cells(BULLETIN) * 2
    ).checkpoint()


def test_extracts_records_from_messy_sheet(bulletin):
    soy = ("soybeans", "2025/26", "planting")
    wheat = ("wheat", "2025", "harvest")
    records_df = records_of(bulletin)
    columns = [
        "row_idx",
        "crop",
        "crop_season",
        "activity",
        "state",
        "state_code",
        "is_total",
        *MEASURE_NAMES,
    ]
    assert collect_tuples(records_df, *columns) == [
        (7, *soy, "Mato Grosso", "MT", False, 0.8, 0.6, 0.79, 0.75),
        (8, *soy, "Rio Grande do Sul", "RS", False, 0.15, 0.005, None, 0.1),
        (10, *soy, "Total", "", True, 0.47, 0.34, 0.53, 0.54),
        (11, *soy, "Mato Grosso", "MT", False, 0.99, None, 0.79, 0.75),
        (17, *wheat, "Paraná", "PR", False, 1.0, 0.7, 0.9, None),
        (18, *wheat, "Goiás", "GO", False, None, None, None, None),
        (24, "wheat", "2025", "planting", "Ceará", "CE", False, 0.3, 0.2, 0.1, None),
    ]
    weeks = collect_tuples(
        records_df, "report_date", "week_start", "week_end", "source_file"
    )
    assert set(weeks) == {(BASE_DATE, date(2025, 10, 26), BASE_DATE, "a.xlsx")}


def test_each_defect_is_reported_once(bulletin):
    assert collect_tuples(
        findings_of(bulletin), "row_idx", "col_idx", "reason", "value"
    ) == [
        (9, 2, "unknown_label", "Atlantis"),
        (11, 4, "bad_percentage", "n/d"),
        (20, 3, "unknown_crop", "Banana"),
    ]
    misclassified_df = sheet_reports.misfiled_records(bulletin)
    assert collect_tuples(
        misclassified_df, "row_idx", "header_row", "header_label"
    ) == [(24, 20, "Banana")]


def test_unknown_crop_blocks_can_be_skipped(spark, vocabulary):
    cells = make_sheet_cells(BULLETIN + make_block({"Acre": 0.4}))
    rows = collect_tuples(
        records_of(interpret_cells(spark, vocabulary, cells, "skip")), "row_idx"
    )
    assert [row_idx for (row_idx,) in rows] == [7, 8, 10, 11, 17, 18, 29]
    with pytest.raises(ValueError, match="on_unknown_crop"):
        interpret_cells(spark, vocabulary, cells, "drop")


def test_declared_width_limits_parsed_columns(spark, vocabulary):
    rows = [
        *make_block({})[:2],
        ["Estado", "Média 5 anos"],
        [None, BASE_DATE, None, None, BASE_DATE + timedelta(1)],
        ["Acre", 0.1, 0.2, 0.3, 0.4],
    ]
    cells = [
        cell
        for width in (None, 1, 4, 5, 16384)
        for cell in make_sheet_cells(rows, str(width), width)
    ]
    parsed_df = interpret_cells(spark, vocabulary, cells).checkpoint()
    full_width_values = BASE_DATE + timedelta(1), 0.3, 0.4
    assert collect_tuples(
        records_of(parsed_df),
        "path",
        "report_date",
        "progress_pct",
        "five_year_avg_pct",
    ) == [
        ("1", *full_width_values),
        ("16384", *full_width_values),
        ("5", BASE_DATE, 0.3, None),
        ("None", *full_width_values),
    ]
    assert collect_tuples(findings_of(parsed_df), "path", "reason") == [
        ("4", "short_row")
    ]


def test_splitting_long_sheets_preserves_results(spark, vocabulary, data_dir):
    cells_df = split_long_sheets(
        read_table(spark, data_dir, "sheet_cells"), rows_per_section=15
    )
    assert cells_df.agg({"section": "max"}).first()[0] > 20
    parsed_df = interpret_rows(get_sheet_widths(cells_df), vocabulary).checkpoint()
    views = {
        "build_records": records_of,
        "rejected_rows": findings_of,
        "block_inventory": sheet_reports.block_inventory,
        "unknown_crop_records": sheet_reports.misfiled_records,
    }
    for name, view in views.items():
        assert_same_rows(view(parsed_df), run_sql(catalog.sql(name), data_dir))


def test_assembled_rows_preserve_cell_positions_and_gaps(spark):
    cells = make_sheet_cells(
        [[" ", 5, None, "\xa0nota "], [None, None, None, None, None, None, "beyond"]],
        first_column=1,
    )
    [row] = dicts(
        assemble_rows(get_sheet_widths(make_df(spark, cells * 2, "sheet_cells")))
    )
    assert [cell and (cell["text"] or cell["num"]) for cell in row["cells"]] == [
        " ",
        5.0,
        None,
        "\xa0nota ",
    ]
    assert (row["first_text"], row["label_b"]) == ("nota", None)


def find_date_row_by_grammar(row_classes: str) -> tuple[int | None, bool]:
    """Return the index of the date row that applies to the last row, and whether the last row is in a block body."""
    current_block = re.search("C[^C]*A([^CA]*)$", row_classes)
    if not current_block:
        return None, False
    date_rows = [
        current_block.start(1) + match.end()
        for match in re.finditer("H[^HD]*D", current_block[1])
    ]
    is_heading = row_classes[-1] in "UH" or re.search("H[^D]*[YD]$", current_block[1])
    return max(date_rows, default=None), bool(date_rows) and not is_heading


def make_row_sequence_sheets() -> tuple[set[str], list[dict]]:
    """Generate row class sequences and the cells of one sheet per sequence, using the sequence as its path."""

    def make_row(row_class, row_idx):
        rows_by_class = {
            "C": [f"Soja - Safra {row_idx}"],
            "U": ["Uva - Safra 1"],
            "A": ["Colheita" if row_idx % 2 else "Semeadura"],
            "H": ["Estado", "Média 5 anos" if row_idx % 2 else None],
            "R": ["Acre", 0.1],
        }
        return rows_by_class.get(row_class) or [
            None,
            BASE_DATE + timedelta(row_idx),
            *([2024, 2025] if row_class == "Y" else []),
        ]

    rng = random.Random(3)
    sequences = {
        "ARCRARHYDRDRHRDRURARHDRCHDR",
        *("".join(rng.choices("CUAAHHHYDDDRRR", k=25)) for _ in range(300)),
    }
    return sequences, [
        cell
        for seq in sequences
        for cell in make_sheet_cells(
            [make_row(row_class, n) for n, row_class in enumerate(seq, 1)], seq
        )
    ]


@pytest.mark.parametrize(
    ("rows_per_section", "on_unknown_crop"), [(1, "carry"), (4, "skip")]
)
def test_context_propagates_across_section_boundaries(
    spark, vocabulary, rows_per_section, on_unknown_crop
):
    def fill_context(df):
        filled_df = forward_fill_context(
            classify_rows(get_sheet_widths(df), vocabulary.crop_labels), on_unknown_crop
        )
        context_columns = [
            "crop",
            "crop_season",
            "activity",
            "report_date",
            "block_row",
            "has_average",
            "unknown_heading",
        ]
        return filled_df.select("path", "row_idx", "is_body", *context_columns)

    cells_df = make_df(spark, make_row_sequence_sheets()[1], "sheet_cells")
    assert_same_rows(
        fill_context(split_long_sheets(cells_df, rows_per_section)),
        fill_context(cells_df),
    )


def test_context_matches_block_grammar_for_any_row_order(spark, vocabulary):
    sequences, cells = make_row_sequence_sheets()
    filled_df = forward_fill_context(
        classify_rows(
            get_sheet_widths(make_df(spark, cells, "sheet_cells")),
            vocabulary.crop_labels,
        )
    )
    rows = collect_tuples(filled_df, "path", "row_idx", "report_date", "is_body")
    assert len(rows) == sum(map(len, sequences))
    for seq, row_idx, report_date, is_body in rows:
        assert (
            report_date and (report_date - BASE_DATE).days,
            is_body,
        ) == find_date_row_by_grammar(seq[:row_idx]), seq[:row_idx]
