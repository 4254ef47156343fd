"""Tests for shuffle behavior in merges, corrections and updates with too many keys to broadcast."""

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from fieldpace.operators import groups
from fieldpace.plans import merging
from fieldpace.sources.dataset import Dataset
from fieldpace.storage import stage
from tests.support.tables import make_df, make_record, collect_tuples


@pytest.fixture
def many_keys(monkeypatch):
    monkeypatch.setattr(groups, "MAX_BROADCAST_KEYS", 0)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_corrections_join_table_in_one_shuffle_without_extra_sort(
    spark, tmp_path, monkeypatch, many_keys
):
    def change_spy(dataset, table):
        plans.append(get_executed_plan(table))
        original_change(dataset, table=table)

    plans, original_change = [], Dataset.change
    monkeypatch.setattr(Dataset, "change", change_spy)
    published_df = make_df(
        spark, [make_record(), make_record(state="Acre")], "published_progress"
    )
    corrections = [
        make_record(progress_pct=0.6),
        make_record(path="2025/b.xlsx", progress_pct=0.7),
        make_record(state="Pará"),
    ]
    result_df = merging.apply_corrections(
        published_df, stage(make_df(spark, corrections * 2, "parsed_records")), tmp_path
    )
    [plan] = plans
    assert "WindowGroupLimit" in plan and plan.count("Exchange") == 2
    assert "ShuffledHashJoin" in get_executed_plan(
        result_df
    ) and "Sort" not in get_executed_plan(result_df)
    changed_df = result_df.filter(col("action") != "kept")
    assert collect_tuples(changed_df, "state", "action") == [
        ("Bahia", "updated"),
        ("Pará", "inserted"),
    ]
    assert collect_tuples(result_df, "state", "progress_pct") == [
        ("Acre", 0.5),
        ("Bahia", 0.7),
        ("Pará", 0.5),
    ]


def test_insert_only_table_is_read_without_shuffle(
    spark, vocabulary, tmp_path, many_keys
):
    published_df = make_df(spark, [make_record()], "published_progress")
    records_df = make_df(
        spark,
        [make_record(progress_pct=0.9), make_record(state="Acre")] * 2,
        "parsed_records",
    )
    result_df = merging.merge_records(
        published_df, records_df, vocabulary.crop_labels, tmp_path
    )
    assert "hashpartitioning" not in get_executed_plan(result_df)
    assert collect_tuples(result_df, "state", "progress_pct", "action") == [
        ("Acre", 0.5, "inserted"),
        ("Bahia", 0.5, "kept"),
    ]


def test_deleted_and_reinserted_row_is_not_duplicated(spark, tmp_path, many_keys):
    dataset = Dataset(spark, tmp_path)
    for value, action in enumerate(
        ["inserted", "deleted", "inserted", "updated", "deleted"]
    ):
        df = make_df(spark, [make_record(progress_pct=value)], "published_progress")
        dataset.change(
            table=df.withColumns({"changed_by": lit("update"), "action": lit(action)})
        )
        assert collect_tuples(
            dataset.actions_since(None), "progress_pct", "action"
        ) == [(value, action)]
        assert collect_tuples(dataset.read(), "progress_pct") == (
            [] if action == "deleted" else [(value,)]
        )


def test_many_keys_in_a_small_file_are_not_broadcast(spark, tmp_path):
    dataset = Dataset(spark, tmp_path)
    published_df = make_df(
        spark, [make_record(), make_record(state="Acre")], "published_progress"
    )
    dataset.replace(
        table=published_df.withColumns(
            {"changed_by": lit("update"), "action": lit("inserted")}
        )
    )
    publisher_ids = explode(sequence(lit(1).cast("long"), lit(150_000)))
    keys_df = stage(
        published_df.filter(col("state") == "Acre").withColumn(
            "publisher_id", publisher_ids
        )
    )
    many_keys_result, few_keys_result = (
        dataset.rows_for(df, ["2025-11"])
        for df in (keys_df, keys_df.filter(col("publisher_id") < 10))
    )
    assert (
        groups.is_small(keys_df)
        and "Broadcast" not in get_executed_plan(many_keys_result)
        and "Broadcast" in get_executed_plan(few_keys_result)
    )
    assert (
        collect_tuples(many_keys_result, "state")
        == collect_tuples(few_keys_result, "state")
        == [("Acre",)]
    )
