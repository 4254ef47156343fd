"""Columns, keys and schemas shared by all jobs."""

RECORD_TYPES = {
    "report_date": "date",
    "week_start": "date",
    "week_end": "date",
    "crop": "string",
    "crop_season": "string",
    "activity": "string",
    "state": "string",
    "state_code": "string",
    "is_total": "boolean",
    "progress_pct": "double",
    "prev_week_pct": "double",
    "prev_year_pct": "double",
    "five_year_avg_pct": "double",
    "source_file": "string",
}
RECORD_COLUMNS = list(RECORD_TYPES)
PUBLISHED_COLUMNS = ["publisher_id", *RECORD_COLUMNS]
MEASURE_NAMES = ["progress_pct", "prev_week_pct", "prev_year_pct", "five_year_avg_pct"]

# Identifies a publisher's file. Only a workbook's active sheet is read, so this also identifies a sheet.
FILE_KEY = ["publisher_id", "path"]
SHEET_ROW_KEY = [*FILE_KEY, "row_idx"]
# Identifies one delivery of a file, since the same file may land more than once.
LANDING_KEY = [*FILE_KEY, "landed_at"]
# Identifies an observation independently of its publisher.
TOPIC_KEY = ["report_date", "crop", "crop_season", "activity", "state"]
# The published table has one row per logical key.
LOGICAL_KEY = ["publisher_id", *TOPIC_KEY]
# Identifies one table in a weekly report, with a row per state plus a total row.
REPORT_KEY = ["publisher_id", "report_date", "crop", "crop_season", "activity"]
# Identifies a planting or harvest time series, with at most one published row per day.
SERIES_KEY = ["publisher_id", "crop", "crop_season", "activity", "state"]
# The last two columns are only tie-breakers.
OUTPUT_ORDER = [
    "report_date",
    "crop",
    "activity",
    "state",
    "publisher_id",
    "crop_season",
]

_RECORD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in RECORD_TYPES.items()
)
_LABELS_TYPE = "array<struct<kind:string,label:string,meaning:string>>"

CELL_TYPE = "struct<kind:string,text:string,num:double,date:date>"
PUBLISHED_SCHEMA = f"publisher_id bigint, {_RECORD_SCHEMA}"
LOCATED_RECORDS_SCHEMA = (
    f"publisher_id bigint, path string, row_idx int, {_RECORD_SCHEMA}"
)
QUARANTINE_SCHEMA = "publisher_id bigint, path string, file_kind string, size_bytes bigint, reason string, detail string"
LANDINGS_SCHEMA = "publisher_id bigint, path string, landed_at timestamp"
OPENED_FILES_SCHEMA = (
    f"{QUARANTINE_SCHEMA}, sha256 string, origin string, months array<string>, "
    f"known_labels {_LABELS_TYPE}, unknown_labels {_LABELS_TYPE}"
)
LEDGER_SCHEMA = "publisher_id bigint, url string, path string, downloaded_at timestamp"

TABLE_SCHEMAS = {
    "raw_files": "publisher_id bigint, path string, landed_at timestamp, content binary",
    "sheet_cells": f"publisher_id bigint, path string, declared_cols int, row_idx int, col_idx int, cell {CELL_TYPE}",
    "parsed_records": f"publisher_id bigint, path string, row_idx int, loaded_at timestamp, {_RECORD_SCHEMA}",
    "published_progress": PUBLISHED_SCHEMA,
    "listing_pages": (
        "listing_id bigint, page_no int, publisher_id bigint, url string, fetched_at timestamp, html string"
    ),
    "downloads": "download_id bigint, publisher_id bigint, url string, path string, downloaded_at timestamp",
    "ledger_files": "publisher_id bigint, body string",
    "archive_catalog": "publisher_id bigint, archive_year int, url string",
    "crop_labels": "label string, crop string",
    "state_labels": "label string, state_code string",
    "state_codes": "state_code string, state string",
}
