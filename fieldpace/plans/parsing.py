"""Parse landed workbooks into records, and report unreadable files and rejected rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldpace.concurrency import run_concurrently
from fieldpace.operators.blocks import (
    UnknownCropPolicy,
    findings_of,
    interpret_classified_rows,
    records_of,
    prune_for_reporting,
)
from fieldpace.operators.inventory import ingest_counts
from fieldpace.operators.rows import (
    TABLE_COLUMNS,
    classify_row_features,
    extract_wide_row_features,
)
from fieldpace.operators.sections import ROWS_PER_SECTION, with_sections
from fieldpace.operators.wording import summarise_workbook_contents
from fieldpace.plans.reports import build_report_writers
from fieldpace.schemas import FILE_KEY
from fieldpace.sources.archives import list_archives
from fieldpace.sources.trees import landed_files
from fieldpace.sources.workbooks import (
    ROWS_PER_CHUNK,
    decode_workbooks,
    get_file_statuses,
    has_complete_rows,
    to_typed_rows,
    get_unreadable_files,
)
from fieldpace.storage import Scratch, in_tasks, stage
from fieldpace.vocabulary import Vocabulary

# With one scan task per core, Spark packs the largest files together, creating stragglers that leave other cores idle.
_TASKS_PER_CORE = 4


class ParseResult(NamedTuple):
    """Parsed records, per-workbook metadata (status, `sha256` and content summary), and reports keyed by name."""

    records: DataFrame
    workbooks: DataFrame
    reports: dict[str, DataFrame]


def parse_workbooks(
    files: DataFrame,
    vocabulary: Vocabulary,
    on_unknown_crop: UnknownCropPolicy = "carry",
    scratch: Scratch | None = None,
) -> ParseResult:
    """Parse the workbooks in `files`. Both expensive steps are staged to avoid recomputing them for each result."""
    spark = files.sparkSession
    scratch = scratch or Scratch(files.sparkSession)
    with in_tasks(spark, _TASKS_PER_CORE * spark.sparkContext.defaultParallelism):
        decoded = scratch.stage(decode_workbooks(files))
        rows = scratch.stage(
            prune_for_reporting(
                interpret_decoded(decoded, vocabulary, on_unknown_crop, scratch=scratch)
            )
        )
    records = records_of(rows)
    file_statuses = get_file_statuses(
        decoded.filter(col("piece") == 0), "workbook", "sha256"
    )
    reports = {
        "quarantine": get_unreadable_files(decoded, "workbook"),
        "rejected_rows": findings_of(rows),
        "ingest_counts": ingest_counts(file_statuses, records),
    }
    return ParseResult(
        records,
        file_statuses.join(
            summarise_workbook_contents(rows, on_unknown_crop), FILE_KEY, "left"
        ),
        reports,
    )


def reading_of(vocabulary: Vocabulary, on_unknown_crop: UnknownCropPolicy) -> str:
    """Return a fingerprint of all settings that affect a workbook's parsed records."""
    return f"{on_unknown_crop}-{vocabulary.fingerprint()}"


def interpret_decoded(
    decoded: DataFrame,
    vocabulary: Vocabulary,
    on_unknown_crop: UnknownCropPolicy = "carry",
    rows_per_section: int = ROWS_PER_SECTION,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Interpret staged, decoded workbooks like `blocks.interpret_rows`, shuffling cells only if rows are incomplete."""
    long_sheets = decoded.filter(
        col("piece") == rows_per_section // ROWS_PER_CHUNK
    ).select(*FILE_KEY)
    all_sheets_short, all_rows_complete = run_concurrently(
        decoded.sparkSession, long_sheets.isEmpty, lambda: has_complete_rows(decoded)
    )
    rows = extract_wide_row_features(
        to_typed_rows(decoded, TABLE_COLUMNS, all_rows_complete, scratch)
    )
    rows = classify_row_features(rows, vocabulary.crop_labels)
    if not all_sheets_short:
        rows = with_sections(rows, stage(long_sheets), rows_per_section)
    return interpret_classified_rows(rows, vocabulary, on_unknown_crop)


def parse_reports(
    spark: SparkSession,
    raw: str,
    output_dir: str,
    *,
    vocabulary: Vocabulary | None = None,
    on_unknown_crop: UnknownCropPolicy = "carry",
) -> DataFrame:
    """Parse a workbook, a folder of workbooks or a table of landed files into records, without deduplicating.

    Writes the `quarantine`, `rejected_rows` and `ingest_counts` reports.
    """
    parsed = parse_workbooks(
        landed_files(spark, raw),
        vocabulary or Vocabulary.builtin(spark),
        on_unknown_crop,
    )
    run_concurrently(spark, *build_report_writers(parsed.reports, output_dir))
    return parsed.records


def find_unreadable_files(files: DataFrame) -> DataFrame:
    """Return unreadable workbooks and yearly archives with the failure reason. Tasks emit only file statuses."""
    unreadable_workbooks = get_unreadable_files(
        decode_workbooks(files, with_values=False), "workbook"
    )
    return unreadable_workbooks.union(
        get_unreadable_files(list_archives(files), "archive")
    )
