"""Merge external records into the dataset in an output directory without rebuilding it.

Only changed rows are written. If the dataset does not exist yet, it is initialised from `published`, if given.
Both jobs return the full table with each row's `action` in this run. `publishing.publish` refreshes the outputs.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fieldpace.concurrency import run_concurrently
from fieldpace.functions.measures import is_in_range
from fieldpace.operators import groups
from fieldpace.operators.duplicates import keep_first
from fieldpace.operators.merges import corrected_rows, latest_valid, missing_rows
from fieldpace.operators.quality import with_rule_violations
from fieldpace.plans.reports import build_report_writers
from fieldpace.schemas import PUBLISHED_COLUMNS
from fieldpace.sources.dataset import Dataset
from fieldpace.sources.months import collect_months
from fieldpace.storage import in_tasks


def merge_records(
    published: DataFrame | None,
    records: DataFrame,
    crop_labels: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Insert valid records with new keys, and write invalid records to the `invalid_records` report."""
    validated = with_rule_violations(records, crop_labels)
    is_valid = col("broken_rules") == ""
    merged, _ = run_concurrently(
        records.sparkSession,
        lambda: _merge_candidates(
            published,
            validated.filter(is_valid),
            keep_first,
            output_dir,
            missing_rows,
            "merge",
        ),
        *build_report_writers(
            {"invalid_records": validated.filter(~is_valid).distinct()}, output_dir
        ),
    )
    return merged


def apply_corrections(
    published: DataFrame | None, records: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert the most recently loaded valid record for each key, if the key is new or its measures differ."""
    candidates = records.filter(is_in_range("progress_pct"))
    return _merge_candidates(
        published, candidates, latest_valid, output_dir, corrected_rows, "correction"
    )


def _merge_candidates(
    published: DataFrame | None,
    candidates: DataFrame,
    deduplicate: Callable[[DataFrame], DataFrame],
    output_dir: str,
    compute_changes: Callable[[DataFrame, DataFrame], DataFrame],
    command: str,
) -> DataFrame:
    """Deduplicate `candidates` and merge them into the dataset. Deduplication and the join share one shuffle."""
    dataset = Dataset(candidates.sparkSession, output_dir)

    def bootstrap_dataset() -> int | None:
        if published is not None and dataset.versions.newest() is None:
            audit_columns = {"changed_by": lit("import"), "action": lit("inserted")}
            dataset.replace(
                table=published.select(*PUBLISHED_COLUMNS).withColumns(audit_columns)
            )
        return dataset.versions.newest()

    base_version, months, candidate_count = run_concurrently(
        dataset.spark,
        bootstrap_dataset,
        lambda: collect_months(candidates),
        candidates.count,
    )
    if candidate_count <= groups.MAX_BROADCAST_KEYS:
        target_rows = dataset.rows_for(candidates, months)
    else:
        target_rows = dataset.read(months=months).hint("merge")
    source_rows = deduplicate(candidates).select(*PUBLISHED_COLUMNS)
    with in_tasks(
        dataset.spark,
        groups.estimate_num_partitions(
            candidates, candidate_count + dataset.stored_rows(months)
        ),
    ):
        dataset.change(
            table=compute_changes(target_rows, source_rows).withColumn(
                "changed_by", lit(command)
            )
        )
    return dataset.actions_since(base_version)
