"""Tests for the query plan properties that scalability depends on."""

import contextlib
import io
import re

import pytest

from fieldpace.operators import groups
from fieldpace.queries import catalog
from fieldpace.sources.tables import read_table

# Maximum number of shuffles allowed for each lazily evaluated query.
SHUFFLES = {
    "build_records": 2,
    "block_inventory": 2,
    "assemble_rows": 2,
    "conform_states": 1,
    "dedup_first": 1,
    "weekly_gains": 1,
    "five_year_baseline": 1,
    "daily_progress": 1,
    "month_end_progress": 1,
    "stalled_planting": 1,
    "total_vs_states": 1,
    "state_pivot": 1,
    "publisher_consensus": 2,
}


def explain_query(spark, data_dir, name: str) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        catalog.all_queries()[name](spark, data_dir).explain("formatted")
    return stdout.getvalue()


@pytest.mark.parametrize("name", SHUFFLES)
def test_plans_are_jvm_only_and_within_shuffle_limit(spark, data_dir, name):
    plan = explain_query(spark, data_dir, name)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) <= SHUFFLES[name]
    assert not re.search("Python|InArrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_duplicates_are_dropped_before_the_shuffle(spark, data_dir):
    assert re.search(
        r"row_number\(\), 1, Partial", explain_query(spark, data_dir, "dedup_first")
    )


@pytest.mark.parametrize("name", ["recovered_weeks", "season_label_repairs"])
def test_season_repairs_shuffle_once_and_scale_partitions_with_row_count(
    spark, data_dir, monkeypatch, name
):
    monkeypatch.setattr(
        groups,
        "ROWS_PER_TASK",
        read_table(spark, data_dir, "published_progress").count() // 20 + 1,
    )
    assert catalog.all_queries()[name](spark, data_dir).rdd.getNumPartitions() == 20
    assert (
        len(
            re.findall(
                r"^\(\d+\) Exchange", explain_query(spark, data_dir, name), re.MULTILINE
            )
        )
        == 1
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, data_dir):
    assert "content" not in explain_query(spark, data_dir, "pending_archives")
    assert "EqualTo(col_idx,2)" in explain_query(spark, data_dir, "fold_labels")
    stalled_plan = explain_query(spark, data_dir, "stalled_planting")
    assert (
        "EqualTo(activity,planting)" in stalled_plan
        and "source_file" not in stalled_plan
    )


def test_links_are_extracted_without_python_udfs(spark, data_dir):
    assert not re.search(
        "Python|InArrow", explain_query(spark, data_dir, "safe_filenames")
    )


def test_cells_are_aggregated_only_in_partitions_of_bounded_size(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(
        groups,
        "ROWS_PER_TASK",
        read_table(spark, data_dir, "sheet_cells").count() // 20 + 1,
    )
    plan_nodes = re.findall(
        r"^\(\d+\) (Exchange|\w*Aggregate)",
        explain_query(spark, data_dir, "clean_percentages"),
        re.MULTILINE,
    )
    assert plan_nodes[0] == "Exchange" and plan_nodes.count("Exchange") == 1
    assert (
        catalog.all_queries()["clean_percentages"](
            spark, data_dir
        ).rdd.getNumPartitions()
        == 20
    )
