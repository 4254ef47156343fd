"""Tests for parsing and normalizing percentages, labels and paths, using synthetic edge cases."""

import unicodedata
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldpace.functions import paths
from fieldpace.functions.cells import fraction_of
from fieldpace.functions.dates import season_year
from fieldpace.functions.text import match_key, strip
from fieldpace.operators.lookups import (
    parse_activity,
    with_crop,
    with_state_code,
    with_state_name,
)
from fieldpace.schemas import CELL_TYPE
from fieldpace.vocabulary import CROPS, Vocabulary
from tests.support.tables import cell, evaluate_column_function, collect_tuples


def test_parses_percentages(spark):
    cases = [
        *((number, number) for number in (0.56, 1.0, 0.005, 0, 56, -0.2)),
        (True, 1.0),
        ("0,5", 0.005),
        ("0,5% **", 0.005),
        ("50%", 0.5),
        ("100", 1.0),
        ("\xa012,5 %\n", 0.125),
        ("15% (1)", 0.15),
        ("15% (rev. 2)", 0.15),
        ("85,8% ⁽¹⁾", 0.858),
        ("40 2", 0.4),
        ("0.56", 0.0056),
        ("-5%", 0.05),
        ("10 a 20%", 0.2),
        ("1.234,5", 2.345),
        ("5,", 0.05),
        ("-5.", -0.05),
        ("nota " * 20_000 + "7%", 0.07),
    ]
    invalid_values = [
        None,
        "",
        " - ",
        "n/d",
        "nan",
        "inf",
        "5d",
        "15%* (1)",
        "#DIV/0!",
        "9" * 50_000 + "x",
        date(2025, 1, 1),
    ]
    cases += [
        (value, None) for value in [*invalid_values, {"kind": "other"}, {"kind": "str"}]
    ]
    values, expected = zip(*cases)
    assert evaluate_column_function(
        spark, fraction_of, list(map(cell, values)), CELL_TYPE
    ) == pytest.approx(expected)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text("aEçÃéª¹ﬁ½…İ́̃ \t\n\xa0 　"), min_size=50))
def test_match_keys_agree_with_unicodedata(spark, texts):
    def normalize(text):
        return "".join(
            c
            for c in unicodedata.normalize("NFKD", " ".join(text.split()))
            if unicodedata.category(c)[0] != "M"
        )

    assert evaluate_column_function(spark, match_key, [*texts, None]) == [
        *(normalize(text).lower() for text in texts),
        None,
    ]


def run_lookup(
    spark, lookup_fn, expected: dict, input_col: str, output_col: str
) -> dict:
    rows = collect_tuples(
        lookup_fn(
            spark.createDataFrame(
                [(label,) for label in expected], f"{input_col} string"
            )
        ),
        input_col,
        output_col,
    )
    assert len(rows) == len(expected)
    return dict(rows)


def test_maps_labels_to_crops(spark, vocabulary):
    expected = CROPS | {
        "  Soja  ": "soybeans",
        "Milho  1ª": "corn_1",
        "FEIJAO 1a": "dry_beans_1",
    }
    expected |= dict.fromkeys(["Banana", "Milho", "Milho 1º", "", None])
    crops = run_lookup(
        spark,
        lambda df: with_crop(df, vocabulary.crop_labels),
        expected,
        "crop_label",
        "crop",
    )
    assert crops == expected


def test_maps_labels_to_state_codes(spark, vocabulary):
    expected = {
        "Goiás": "GO",
        "Goiás": "GO",
        "Mato G. do Sul": "MS",
        "SAO PAULO": "SP",
        "ESPIRITO  SANTO": "ES",
    }
    expected |= {"Mato \t Grosso": "MT", "mato\xa0grosso": "MT"}
    expected |= dict.fromkeys(["mato  grosso", "MT", "Atlantis", None])
    codes = run_lookup(
        spark,
        lambda df: with_state_code(df, vocabulary.state_labels),
        expected,
        "label",
        "state_code",
    )
    assert codes == expected


def test_state_lookup_prefers_exact_match_then_lowest_code(spark):
    labels_df = spark.createDataFrame(
        [("Pará", "PA"), ("Para", "ZZ")], "label string, state_code string"
    )
    expected = {"Para": "ZZ", "PARA": "PA"}
    assert (
        run_lookup(
            spark,
            lambda df: with_state_code(df, labels_df),
            expected,
            "label",
            "state_code",
        )
        == expected
    )


def test_maps_state_codes_to_names(spark, vocabulary):
    expected = {"mt": "Mato Grosso", "zz": "zz", " MT": " MT", "": "", None: None}
    names = run_lookup(
        spark,
        lambda df: with_state_name(df, vocabulary.state_codes),
        expected,
        "state_code",
        "state",
    )
    assert names == expected


def test_parses_activities(spark):
    labels = [
        "Semeadura",
        " Colheita *",
        "Colheita*",
        "COLHEITA * *\xa0",
        "Transporte",
        "*Colheita",
        "Colhéita",
        None,
    ]
    expected = ["planting", "harvest", "harvest", "harvest", None, None, None, None]
    assert (
        evaluate_column_function(
            spark, lambda label: parse_activity(strip(label)), labels
        )
        == expected
    )


def test_builtin_vocabulary_matches_sample_tables(spark, vocabulary, data_dir):
    sample_vocabulary = Vocabulary.read(spark, data_dir)
    for name in vars(sample_vocabulary):
        assert collect_tuples(getattr(vocabulary, name)) == collect_tuples(
            getattr(sample_vocabulary, name)
        )


def test_identifies_workbook_paths(spark):
    valid = ["a.xlsx", "2025/A.XLSX", "2025/_a.xlsx", ".old/~tmp/a.xlsx"]
    invalid = [
        "2025/~$a.xlsx",
        "2025/.a.xlsx",
        "a.xlsx.part",
        "a.xlsx/b.txt",
        "axlsx",
        "2025.zip",
    ]
    assert evaluate_column_function(spark, paths.is_workbook, valid + invalid) == [
        True
    ] * len(valid) + [False] * len(invalid)


def test_paths_sort_segment_by_segment(spark):
    names = [
        "a/x.xlsx",
        "a - x.xlsx",
        "a.xlsx",
        "a/b/x.xlsx",
        "É.xlsx",
        "z.xlsx",
        "a\t/x.xlsx",
    ]
    sort_keys = dict(
        zip(names, evaluate_column_function(spark, paths.path_order, names))
    )
    assert sorted(names, key=sort_keys.get) == sorted(
        names, key=lambda name: name.split("/")
    )


def test_extracts_years_from_paths_and_seasons(spark):
    texts = ["2025/26", "2025.zip", "20250/a", "x/2025.zip", "2025.ZIP", "atual"]
    assert evaluate_column_function(spark, paths.folder_year, texts) == [
        2025,
        None,
        None,
        None,
        None,
        None,
    ]
    assert evaluate_column_function(spark, paths.archive_year, texts) == [
        None,
        2025,
        None,
        None,
        None,
        None,
    ]
    assert evaluate_column_function(spark, season_year, texts) == [
        2025,
        2025,
        2025,
        None,
        2025,
        None,
    ]
