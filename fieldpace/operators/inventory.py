"""Inventory each publisher's landed files and plan the remaining downloads and archive extractions."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    inline,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)

from fieldpace.functions.paths import (
    get_archive_path,
    archive_year,
    base_name,
    is_year_folder_workbook,
    folder_year,
    matches_years,
    is_workbook,
    path_order,
)
from fieldpace.operators.duplicates import keep_first
from fieldpace.operators.groups import first_per_group, with_group_size_and_min
from fieldpace.operators.links import DISCOVERY_ORDER
from fieldpace.operators.ranking import with_group_row_number
from fieldpace.schemas import FILE_KEY
from fieldpace.storage import stage

# From this year on, reports are linked individually from a listing. Earlier ones come in yearly archives.
FIRST_LISTING_YEAR = 2025


def filter_by_years(files: DataFrame, years: Iterable[int] | None) -> DataFrame:
    """Filter to the archives and year folders of the given years. Keep all files if no years are given."""
    return files.filter(matches_years("path", years))


def list_workbooks(files: DataFrame, order_by: list[Column]) -> DataFrame:
    """List workbooks, ranked per publisher by `order_by`. `files` must have `content` or `size_bytes`."""
    size = (
        col("size_bytes")
        if "size_bytes" in files.columns
        else octet_length("content").cast("long")
    )
    workbooks = files.filter(is_workbook("path")).select(
        *FILE_KEY,
        base_name("path").alias("source_file"),
        folder_year("path").alias("year"),
        size.alias("size_bytes")
    )
    # Stage first so that sampling for the sort doesn't read every file's content a second time.
    return with_group_row_number(
        stage(workbooks), ["publisher_id"], order_by, "ingest_rank"
    )


def identical_workbooks(files: DataFrame) -> DataFrame:
    """Find workbooks whose content duplicates an earlier path of the same publisher. Only digests are shuffled."""
    size = octet_length("content").cast("long")
    digests = files.filter(is_workbook("path") & (size > 0)).select(
        *FILE_KEY, size.alias("size_bytes"), sha2("content", 256).alias("digest")
    )
    with_sort_key = stage(digests).withColumn(
        "place", struct(path_order("path").alias("order"), "path")
    )
    groups = with_group_size_and_min(
        with_sort_key, ["publisher_id", "size_bytes", "digest"], "place"
    )
    original_path = col("group_least.path")
    return groups.filter(col("path") != original_path).select(
        *FILE_KEY,
        original_path.alias("original_path"),
        "size_bytes",
        col("group_size").alias("copies")
    )


def ingest_counts(workbooks: DataFrame, records: DataFrame) -> DataFrame:
    """Count workbooks, workbooks without records, and records at the file, year and publisher levels."""
    record_counts = records.groupBy(*FILE_KEY).count()
    workbook_counts = workbooks.select(
        *FILE_KEY, folder_year("path").alias("year")
    ).join(record_counts, FILE_KEY, "left")
    grouping_sets = [
        ["publisher_id", "year", "path"],
        ["publisher_id", "year"],
        ["publisher_id"],
    ]
    level = (
        when(grouping("year") == 1, "publisher")
        .when(grouping("path") == 1, "year")
        .otherwise("file")
    )
    totals = workbook_counts.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        level.alias("level"),
        count("*").alias("files"),
        count_if(col("count").isNull()).alias("empty_files"),
        coalesce(F.sum("count"), lit(0)).alias("records"),
    )
    return totals.select("level", *grouping_sets[0], "files", "empty_files", "records")


def list_populated_year_folders(files: DataFrame) -> DataFrame:
    """List the year folders that directly contain `.xlsx` files, with the file count as `landed`."""
    workbooks = files.filter(is_year_folder_workbook("path"))
    return workbooks.groupBy("publisher_id", folder_year("path").alias("year")).agg(
        count("*").alias("landed")
    )


def flag_eligible_archives(landings: DataFrame) -> DataFrame:
    """Return yearly archive landings, with `counts` true if the archive landed before every workbook in its year folder.

    Each landing is evaluated independently. Workbooks are pre-aggregated to one timestamp per year before the shuffle.
    """
    per_year = landings.groupBy("publisher_id", get_archive_path("path")).agg(
        F.min(when(is_year_folder_workbook("path"), col("landed_at"))).alias(
            "filled_at"
        ),
        collect_list(
            when(archive_year("path").isNotNull(), struct(*landings.columns))
        ).alias("archives"),
    )
    is_eligible = col("filled_at").isNull() | (col("filled_at") > col("landed_at"))
    return (
        per_year.select(inline("archives"), "filled_at")
        .withColumn("counts", is_eligible)
        .drop("filled_at")
    )


def plan_archives(
    catalog: DataFrame, files: DataFrame, years: Iterable[int]
) -> DataFrame:
    """Return the next backfill step as `status` for each publisher and requested year."""
    join_keys = ["publisher_id", "year"]
    publishers = (
        catalog.select("publisher_id").union(files.select("publisher_id")).distinct()
    )
    requested = publishers.withColumn(
        "year", explode(lit(sorted(set(years))).cast("array<int>"))
    )
    archives = files.select(
        "publisher_id",
        archive_year("path").alias("year"),
        lit(True).alias("has_archive"),
    )
    joined = (
        requested.join(
            catalog.withColumnRenamed("archive_year", "year"), join_keys, "left"
        )
        .join(list_populated_year_folders(files), join_keys, "left")
        .join(archives, join_keys, "left")
        .fillna(0, ["landed"])
    )
    status = (
        when(col("year") >= FIRST_LISTING_YEAR, "listing")
        .when(col("url").isNull(), "no_archive")
        .when(col("landed") > 0, "present")
        .when(col("has_archive"), "unpack")
        .otherwise("fetch")
    )
    return joined.select(*join_keys, "url", "landed", status.alias("status"))


def plan_downloads(
    manifest: DataFrame, files: DataFrame, force: bool = False
) -> DataFrame:
    """Assign each discovered URL a target path and a status of `present`, `fetch` or `collision`.

    When several URLs map to the same path, only the first discovered is fetched. With `force`,
    files that have already landed are planned for download again.
    """
    candidates = first_per_group(
        manifest, ["publisher_id", "url"], DISCOVERY_ORDER
    ).select(
        "publisher_id",
        "url",
        "title",
        concat_ws("/", "year", "file_name").alias("path"),
        struct(*DISCOVERY_ORDER).alias("sighting"),
    )
    planned = with_group_size_and_min(stage(candidates), FILE_KEY, "sighting")
    status = when(col("sighting") == col("group_least"), "fetch").otherwise("collision")
    if not force:
        planned = planned.join(
            files.select(*FILE_KEY, lit(True).alias("has_landed")), FILE_KEY, "left"
        )
        status = when(col("has_landed"), "present").otherwise(status)
    return planned.select(
        "publisher_id",
        "url",
        "title",
        "path",
        status.alias("status"),
        col("group_size").alias("urls_on_path"),
    )


def trace_downloads(
    plan: DataFrame,
    downloads: DataFrame,
    files: DataFrame,
    quarantine: DataFrame,
    records: DataFrame,
) -> DataFrame:
    """Return each URL's download count, record counts before and after deduplication, and pipeline outcome.

    `plan` must come from `plan_downloads` with `force=True`.
    """

    def count_per_file(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy(*FILE_KEY).agg(count("*").alias(output_col))

    download_counts = downloads.groupBy("publisher_id", "url").agg(
        count_distinct("download_id").alias("downloads")
    )
    landed = (
        files.select(*FILE_KEY, lit(True).alias("has_landed"))
        .join(quarantine.select(*FILE_KEY, "reason"), FILE_KEY, "left")
        .join(count_per_file(records, "records"), FILE_KEY, "left")
        .join(count_per_file(keep_first(records), "kept"), FILE_KEY, "left")
    )
    # Exclude collisions from the join so that a path shared by many URLs doesn't become a hot key.
    owns_path = col("status") != "collision"
    traced = (
        plan.filter(owns_path)
        .join(landed, FILE_KEY, "left")
        .unionByName(plan.filter(~owns_path), allowMissingColumns=True)
    )
    traced = traced.join(download_counts, ["publisher_id", "url"], "left").fillna(
        0, ["downloads", "records", "kept"]
    )
    outcome = (
        when(~owns_path, "collision")
        .when(
            col("has_landed").isNull(),
            when(col("downloads") == 0, "not_fetched").otherwise("lost"),
        )
        .when(col("reason").isNotNull(), "unreadable")
        .when(col("records") == 0, "no_records")
        .when(col("kept") == 0, "superseded")
        .otherwise("published")
    )
    return traced.select(
        "publisher_id",
        "url",
        "path",
        "downloads",
        "records",
        "kept",
        outcome.alias("outcome"),
    )
