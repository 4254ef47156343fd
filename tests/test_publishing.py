"""Tests for publishing a stored table: one sort shared by all sinks, and summaries merged from monthly aggregates."""

import csv

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import expr, lit, md5, right

from fieldpace.operators.summaries import coverage_summary, dataset_summary
from fieldpace.plans import publishing
from fieldpace.plans.publishing import publish, sorted_once
from fieldpace.schemas import OUTPUT_ORDER
from fieldpace.sources.dataset import Dataset
from fieldpace.sources.tables import read_table
from tests.support.comparison import assert_same_rows
from tests.support.tables import make_df, make_record, collect_tuples


def add_change_columns(df, action: str = "inserted"):
    return df.withColumns({"changed_by": lit("merge"), "action": lit(action)})


def assert_summaries_match(spark, output_dir, table) -> None:
    for name, summarize in (
        ("summary", dataset_summary),
        ("coverage", coverage_summary),
    ):
        assert_same_rows(
            spark.read.parquet(f"{output_dir}/reports/{name}.parquet"), summarize(table)
        )


def test_sinks_share_one_range_shuffle_and_stay_sorted_across_part_files(
    spark, data_dir, tmp_path, monkeypatch, many_partitions
):
    table = read_table(spark, data_dir, "published_progress").filter(
        "report_date >= '2026-06-01'"
    )
    rows_read = spark.sparkContext.accumulator(0)
    plans = {}
    original_replace_months = publishing.replace_months

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def capture_plan_and_write(df, path, *options):
        plans[path] = df._jdf.queryExecution().sparkPlan().nodeName()
        original_replace_months(df, path, *options)

    monkeypatch.setattr(publishing, "replace_months", capture_plan_and_write)
    dataset = Dataset(spark, tmp_path)
    with sorted_once(table.mapInArrow(count_rows, table.schema)) as sorted_df:
        dataset.replace(table=add_change_columns(sorted_df))
        publish(dataset, sorted_df)
    # A range shuffle reads its input twice: once to sample partition bounds and once to shuffle the rows.
    assert rows_read.value == 2 * table.count()
    assert list(plans.values()) == ["InMemoryTableScan"] * 3

    expected = [tuple(map(str, row)) for row in collect_tuples(table, *OUTPUT_ORDER)]
    part_files = sorted(tmp_path.glob("progress.parquet/*/part-*"))
    assert len(part_files) > len({part.parent for part in part_files}) > 3
    parquet_rows = pa.concat_tables(
        pq.ParquetFile(part).read() for part in part_files
    ).to_pylist()
    csv_parts = (
        part.read_text(encoding="utf-8").splitlines()
        for part in sorted(tmp_path.glob("progress.csv/*/part-*"))
    )
    for rows in (
        parquet_rows,
        [row for lines in csv_parts for row in csv.DictReader(lines)],
    ):
        assert [
            tuple(str(row[name]) for name in OUTPUT_ORDER) for row in rows
        ] == expected


def test_incremental_summaries_match_full_recompute(spark, data_dir, tmp_path):
    table = read_table(spark, data_dir, "published_progress").filter(
        "report_date >= '2025-10-01'"
    )
    # Hash to a few distinct names so that every source file spans multiple months.
    table = table.withColumn("source_file", right(md5("source_file"), lit(1)))
    is_late = expr("month(report_date) = 3")
    is_deleted = expr("report_date > '2026-08-20'")
    dataset = Dataset(spark, tmp_path)
    dataset.replace(table=add_change_columns(table.filter(~is_late)))
    assert_summaries_match(spark, tmp_path, publish(dataset))

    files_before = set(tmp_path.glob("reports/monthly.parquet/*/part-*"))
    dataset.change(
        table=add_change_columns(table.filter(is_late)).union(
            add_change_columns(table.filter(is_deleted), "deleted")
        )
    )
    assert_same_rows(publish(dataset), table.filter(~is_deleted))
    assert_summaries_match(spark, tmp_path, table.filter(~is_deleted))
    written_partitions = {
        part.parent.name
        for part in set(tmp_path.glob("reports/monthly.parquet/*/part-*"))
        - files_before
    }
    assert (
        {"month=2026-03", "month=2026-08"}
        < written_partitions
        <= {f"month=2026-{month:02}" for month in (3, 8, 9, 10, 11)}
    )


def test_table_is_readable_after_all_rows_are_deleted(spark, tmp_path):
    table = make_df(spark, [make_record()], "published_progress")
    dataset = Dataset(spark, tmp_path)
    dataset.replace(table=add_change_columns(table))
    dataset.change(table=add_change_columns(table, "deleted"))
    assert (
        publish(dataset).count()
        == spark.read.parquet(f"{tmp_path}/progress.parquet").count()
        == 0
    )
    assert_summaries_match(spark, tmp_path, table.limit(0))
