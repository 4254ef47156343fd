"""Tests for backfills, updates, merges and exports on a shared table. All input files are synthetic.

Each scenario is a long sequence of small Spark jobs, so the scenarios run concurrently.
"""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fieldpace import cli
from fieldpace.plans.merging import apply_corrections, merge_records
from fieldpace.plans.publishing import export_dataset, publish
from fieldpace.plans.rebuilding import rebuild
from fieldpace.sources import dataset as dataset_module
from fieldpace.sources.dataset import Dataset
from fieldpace.streaming.updating import update
from fieldpace.vocabulary import Vocabulary
from tests.support.landing import (
    SUMMER_DATE,
    append_landed_files,
    collect_progress_values,
    make_report,
)
from tests.support.tables import (
    BASE_DATE,
    make_block,
    make_df,
    make_record,
    collect_tuples,
)
from tests.support.workbooks import read_tree, make_workbook, write_tree, make_zip


def read_parsed_paths(spark, output: Path) -> list[str]:
    counts_df = spark.read.parquet(f"{output}/update/reports/ingest_counts").filter(
        "level = 'file'"
    )
    return [path for _, path in collect_tuples(counts_df, "batch", "path")]


def read_quarantined_paths(spark, output: Path) -> list[tuple]:
    return collect_tuples(
        spark.read.parquet(f"{output}/reports/quarantine.parquet"), "path"
    )


def an_update_keeps_backfilled_years_and_touches_only_its_month(
    spark, raw: Path, output: Path
):
    write_tree(
        raw,
        {
            "2023.zip": make_zip({"old.xlsx": make_report(SUMMER_DATE, Acre=0.1)}),
            "2025/a.xlsx": make_report(Bahia=0.2),
        },
    )
    rebuild(spark, raw, output)
    files_before = read_tree(output)
    new_report = make_report(Pará=0.3, Bahia=0.9)
    write_tree(raw, {"2025/b.xlsx": new_report})
    assert collect_progress_values(update(spark, raw, output)) == {
        "Acre": 0.1,
        "Bahia": 0.2,
        "Pará": 0.3,
    }
    assert read_parsed_paths(spark, output) == ["2025/b.xlsx"]

    files_after = read_tree(output)
    rewritten_partitions = {
        str(Path(path).parent)
        for path in files_before
        if path not in files_after and not path.startswith("reports/")
    }
    assert rewritten_partitions == {
        "progress.csv/month=2025-11",
        "progress.parquet/month=2025-11",
    }
    assert collect_tuples(
        spark.read.parquet(*map(str, output.glob("state/*-changes-*/table"))), "state"
    ) == [("Pará",)]
    assert all(
        "content" not in pq.read_schema(output / path).names
        for path in files_after
        if path.endswith(".parquet")
    )
    assert collect_tuples(
        spark.read.parquet(f"{output}/reports/summary.parquet"), "records"
    ) == [(3,)]

    update(spark, raw, output)
    assert read_tree(output) == files_after


def an_update_opens_no_file_of_another_month_even_to_withdraw_the_last_rows(
    spark, raw: Path, output: Path
):
    write_tree(
        raw,
        {
            "2025/old.xlsx": make_report(SUMMER_DATE, Acre=0.1),
            "2025/a.xlsx": make_report(Bahia=0.2),
        },
    )
    rebuild(spark, raw, output)
    july_files = {
        path: data
        for path, data in read_tree(output).items()
        if "2025-07" in path and "monthly" not in path
    }
    assert {path.split("/")[-3] for path in july_files} == {
        "table",
        "records",
        "progress.parquet",
        "progress.csv",
    }

    def read_summaries() -> list[tuple]:
        report_dfs = (
            spark.read.parquet(f"{output}/reports/{name}.parquet")
            for name in ("summary", "coverage")
        )
        return [
            row
            for df in report_dfs
            for row in collect_tuples(df, "records", "min_date", "max_date")
        ]

    # Corrupt the July files so that the update fails if it reads any of them.
    write_tree(output, dict.fromkeys(july_files, b"not to be opened"))
    write_tree(raw, {"2025/a.xlsx": make_report(Bahia=0.3, Pará=0.3)})
    update(spark, raw, output)
    assert read_summaries() == [(3, SUMMER_DATE, BASE_DATE)] * 2
    write_tree(raw, {"2025/a.xlsx": make_report()})
    update(spark, raw, output)
    assert read_summaries() == [(1, SUMMER_DATE, SUMMER_DATE)] * 2
    write_tree(output, july_files)
    assert (
        collect_progress_values(Dataset(spark, output).read())
        == collect_progress_values(export_dataset(spark, output)["csv"])
        == {"Acre": 0.1}
    )


def archives_that_a_backfill_skipped_stay_closed_and_unopened_files_are_retried(
    spark, raw: Path, output: Path
):
    raw, recovered_raw = raw.with_suffix(".parquet"), raw.with_name("whole.parquet")
    unavailable_files = {
        "2023.zip": make_zip({"m.xlsx": make_report(Pará=0.1)}),
        "2024/a.xlsx": make_report(Acre=0.2),
        "2025/bad.xlsx": b"x",
    }
    append_landed_files(raw, 1, dict.fromkeys(unavailable_files))
    append_landed_files(
        raw,
        0,
        {
            "2024.zip": make_zip({"b.xlsx": make_report(Bahia=0.1)}),
            "2025/z.xlsx": make_report(Acre=0.9),
        },
    )
    assert (
        collect_progress_values(rebuild(spark, raw, output))
        == collect_progress_values(update(spark, raw, output))
        == {"Acre": 0.9}
    )
    assert Dataset(spark, output).versions.newest() == 0
    assert read_quarantined_paths(spark, output) == [
        (path,) for path in unavailable_files
    ]

    append_landed_files(recovered_raw, 1, unavailable_files)
    (raw / "0.parquet").write_bytes((recovered_raw / "0.parquet").read_bytes())
    for _ in range(2):
        assert collect_progress_values(update(spark, raw, output)) == {
            "Acre": 0.2,
            "Pará": 0.1,
        }
    assert read_quarantined_paths(spark, output) == [("2025/bad.xlsx",)]
    assert read_parsed_paths(spark, output) == [
        "2023/m.xlsx",
        "2024/a.xlsx",
        "2025/bad.xlsx",
    ]


def a_changed_vocabulary_reaches_only_the_workbooks_that_it_affects(
    spark, raw: Path, output: Path
):
    builtin_vocabulary = Vocabulary.builtin(spark)
    crop_labels_df = builtin_vocabulary.crop_labels.filter("crop <> 'wheat'")
    state_labels_df = builtin_vocabulary.state_labels.filter("label <> 'Acre'")
    two_crop_workbook = make_workbook(
        make_block({"Bahia": 0.1})
        + make_block({"Pará": 0.2}, crop="Trigo")
        + [["Fonte:"], ["Atlantis"]]
    )
    files = {
        "2023.zip": make_zip(
            {"a.xlsx": two_crop_workbook, "b.xlsx": make_report(Pará=0.3)}
        ),
        "2023/a.xlsx": make_report(Ceará=0.9),
    }
    write_tree(
        raw,
        files
        | {"2025/c.xlsx": make_report(Acre=0.4), "2025/d.xlsx": make_report(Goiás=0.5)},
    )

    def read_unknown_labels() -> list[tuple]:
        return collect_tuples(
            spark.read.parquet(f"{output}/reports/unknown_labels.parquet")
        )

    progress_df = rebuild(
        spark,
        raw,
        output,
        force=True,
        vocabulary=Vocabulary(
            crop_labels_df, state_labels_df, builtin_vocabulary.state_codes
        ),
    )
    assert collect_progress_values(progress_df) == {
        "Bahia": 0.1,
        "Goiás": 0.5,
        "Pará": 0.2,
    }
    assert read_unknown_labels() == [
        ("crop", "Trigo", 1),
        ("state", "Acre", 1),
        ("state", "Atlantis", 1),
    ]
    assert collect_tuples(
        update(spark, raw, output).filter("state <> 'Goiás'"),
        "crop",
        "state",
        "progress_pct",
    ) == [
        ("soybeans", "Acre", 0.4),
        ("soybeans", "Bahia", 0.1),
        ("soybeans", "Pará", 0.3),
        ("wheat", "Pará", 0.2),
    ]
    assert read_parsed_paths(spark, output) == ["2023/a.xlsx", "2025/c.xlsx"]
    assert read_unknown_labels() == [("state", "Atlantis", 1)]
    files_after = read_tree(output)
    update(spark, raw, output)
    assert read_tree(output) == files_after


def new_settings_wait_for_a_workbook_that_cannot_be_opened(
    spark, raw: Path, output: Path
):
    raw, outage_raw, builtin_vocabulary = (
        raw.with_suffix(".parquet"),
        raw.with_name("outage.parquet"),
        Vocabulary.builtin(spark),
    )
    files = {
        "2025/a.xlsx": make_workbook(
            make_block({"Bahia": 0.1}) + make_block({"Pará": 0.2}, crop="Uva")
        )
    }
    append_landed_files(raw, 0, files | {"2025/b.xlsx": make_report(Acre=0.3)})
    append_landed_files(outage_raw, 0, files | {"2025/b.xlsx": None})
    rebuild(spark, raw, output)
    updated_vocabulary = replace(
        builtin_vocabulary,
        state_codes=builtin_vocabulary.state_codes.replace("Acre", "Akre"),
    )
    settings = {"vocabulary": updated_vocabulary, "on_unknown_crop": "skip"}
    assert collect_progress_values(update(spark, outage_raw, output, **settings)) == {
        "Acre": 0.3,
        "Bahia": 0.1,
    }
    assert collect_progress_values(update(spark, raw, output, **settings)) == {
        "Akre": 0.3,
        "Bahia": 0.1,
    }


def a_landed_member_keeps_a_name_that_is_too_long_for_a_file(
    spark, raw: Path, output: Path
):
    long_name = "é" * 200 + ".xlsx"
    write_tree(raw, {"2023.zip": make_zip({long_name: make_report(Acre=0.1)})})
    assert collect_tuples(
        rebuild(spark, raw, output, land_members=True), "source_file"
    ) == [(long_name,)]
    assert collect_tuples(update(spark, raw, output), "source_file") == [(long_name,)]
    assert Dataset(spark, output).versions.newest() == 0


def an_update_restores_what_a_partial_backfill_left_out(spark, raw: Path, output: Path):
    raw = raw.with_suffix(".parquet")
    append_landed_files(
        raw,
        0,
        {
            "2023/a.xlsx": make_report(Pará=0.3),
            "2024/a.xlsx": make_report(Acre=0.4),
            "2025/a.xlsx": make_report(Acre=0.5),
        },
    )
    initial_progress = collect_progress_values(update(spark, raw, output))
    assert collect_progress_values(rebuild(spark, raw, output, years=[2025, 2024])) == {
        "Acre": 0.5
    }
    assert (
        collect_progress_values(update(spark, raw, output))
        == initial_progress
        == {"Acre": 0.4, "Pará": 0.3}
    )


def a_forced_update_reads_replaced_files_and_withdraws_their_old_records(
    spark, raw: Path, output: Path
):
    old_raw = raw.with_name("old.parquet")
    new_raw = raw.with_name("new.parquet")
    unchanged_files = {
        "2024.zip": make_zip({"a.xlsx": make_report(Ceará=0.9)}),
        "2024/a.xlsx": make_report(Ceará=0.1),
    }
    unchanged_files |= {"2025/z.xlsx": make_report(Acre=0.9)}
    original_files = {
        "2025/a.xlsx": make_report(Acre=0.1),
        "2025/b.xlsx": make_report(SUMMER_DATE, Pará=0.1),
        "2025/c.xlsx": b"",
    }
    append_landed_files(old_raw, 0, unchanged_files | original_files)
    append_landed_files(
        new_raw,
        0,
        unchanged_files
        | {
            "2025/a.xlsx": make_report(Bahia=0.2),
            "2025/b.xlsx": b"",
            "2025/c.xlsx": make_report(Goiás=0.2),
        },
    )
    rebuild(spark, old_raw, output)
    expected = {"Acre": 0.9, "Bahia": 0.2, "Ceará": 0.9, "Goiás": 0.2}
    assert (
        collect_progress_values(update(spark, new_raw, output, force=True))
        == collect_progress_values(export_dataset(spark, output)["csv"])
        == expected
    )
    assert read_quarantined_paths(spark, output) == [("2025/b.xlsx",)]
    assert ("Pará", "deleted") in collect_tuples(
        Dataset(spark, output).actions_since(0), "state", "action"
    )
    assert collect_progress_values(update(spark, new_raw, output)) == expected


def a_forced_update_parses_only_workbooks_with_other_bytes(
    spark, raw: Path, output: Path
):
    unchanged_files = {
        "2023.zip": make_zip({"m.xlsx": make_report(Ceará=0.9)}),
        "2025/z.xlsx": make_report(Acre=0.9),
        "2025/bad.xlsx": b"x",
    }
    write_tree(
        raw,
        unchanged_files
        | {
            "2022/a.xlsx": make_report(Acre=0.1, Ceará=0.1),
            "2025/b.xlsx": make_report(Pará=0.1),
        },
    )
    rebuild(spark, raw, output)
    write_tree(raw, {"2025/b.xlsx": make_report(Pará=0.2)})
    assert collect_progress_values(update(spark, raw, output, force=True)) == {
        "Acre": 0.1,
        "Ceará": 0.1,
        "Pará": 0.2,
    }
    assert read_parsed_paths(spark, output) == ["2025/b.xlsx"]
    assert ("2023/m.xlsx", "forced") in collect_tuples(
        Dataset(spark, output).read("opened"), "path", "origin"
    )

    # Load the same contents from a table, minus one file whose keys fall back to previously stored records.
    raw_table = raw.with_suffix(".parquet")
    append_landed_files(
        raw_table,
        0,
        unchanged_files | {"2025/b.xlsx": (raw / "2025/b.xlsx").read_bytes()},
    )
    assert collect_progress_values(update(spark, raw_table, output, force=True)) == {
        "Acre": 0.9,
        "Ceará": 0.9,
        "Pará": 0.2,
    }
    assert read_parsed_paths(spark, output) == ["2025/b.xlsx"]
    assert read_quarantined_paths(spark, output) == [("2025/bad.xlsx",)]


def a_forced_update_parses_equal_bytes_that_were_ranked_or_read_differently(
    spark, raw: Path, output: Path
):
    write_tree(
        raw,
        {"2024/a.xlsx": make_report(Acre=0.1), "2025/a.xlsx": make_report(Acre=0.2)},
    )
    assert collect_progress_values(rebuild(spark, raw, output, years=[2025, 2024])) == {
        "Acre": 0.2
    }
    assert collect_progress_values(update(spark, raw, output, force=True)) == {
        "Acre": 0.1
    }
    builtin_vocabulary = Vocabulary.builtin(spark)
    updated_vocabulary = replace(
        builtin_vocabulary,
        state_codes=builtin_vocabulary.state_codes.replace("Acre", "Akre"),
    )
    assert collect_progress_values(
        update(spark, raw, output, force=True, vocabulary=updated_vocabulary)
    ) == {"Akre": 0.1}


def an_archive_counts_by_landing_time_and_not_by_arrival(
    spark, raw: Path, output: Path
):
    raw = raw.with_suffix(".parquet")
    archive = make_zip(
        {"a.xlsx": make_report(Acre=0.1), "b.xlsx": make_report(Bahia=0.1)}
    )
    append_landed_files(
        raw,
        5,
        {
            "2022.zip": b"cut",
            "2023.zip": archive,
            "2024.zip": make_zip({"a.xlsx": make_report(Pará=0.1)}),
        },
    )
    assert collect_progress_values(update(spark, raw, output)) == {
        "Acre": 0.1,
        "Bahia": 0.1,
        "Pará": 0.1,
    }
    append_landed_files(raw, 6, {"2023/a.xlsx": make_report(Goiás=0.2)})
    append_landed_files(raw, 5, {"2024/~$lock.XLSX": b""})
    assert collect_progress_values(update(spark, raw, output)) == {
        "Bahia": 0.1,
        "Goiás": 0.2,
    }
    assert read_quarantined_paths(spark, output) == [("2022.zip",)]


def landed_members_and_corrections_outlast_updates(spark, raw: Path, output: Path):
    member_content = make_report(Acre=0.1, Bahia=0.1)
    write_tree(raw, {"2023.zip": make_zip({"x/m.xlsx": member_content})})
    rebuild(spark, raw, output, land_members=True)
    assert (raw / "2023/m.xlsx").read_bytes() == member_content
    apply_corrections(
        None, make_df(spark, [make_record(progress_pct=0.7)], "parsed_records"), output
    )
    write_tree(raw, {"2023/a.xlsx": make_report(Acre=0.2, Bahia=0.2)})
    assert collect_progress_values(update(spark, raw, output)) == {
        "Acre": 0.2,
        "Bahia": 0.7,
    }
    assert collect_tuples(Dataset(spark, output).read(), "state", "changed_by") == [
        ("Acre", "update"),
        ("Bahia", "correction"),
    ]
    assert read_parsed_paths(spark, output) == ["2023/a.xlsx"]


SCENARIOS = [
    an_update_keeps_backfilled_years_and_touches_only_its_month,
    an_update_opens_no_file_of_another_month_even_to_withdraw_the_last_rows,
    archives_that_a_backfill_skipped_stay_closed_and_unopened_files_are_retried,
    a_changed_vocabulary_reaches_only_the_workbooks_that_it_affects,
    new_settings_wait_for_a_workbook_that_cannot_be_opened,
    a_landed_member_keeps_a_name_that_is_too_long_for_a_file,
    an_update_restores_what_a_partial_backfill_left_out,
    a_forced_update_reads_replaced_files_and_withdraws_their_old_records,
    a_forced_update_parses_only_workbooks_with_other_bytes,
    a_forced_update_parses_equal_bytes_that_were_ranked_or_read_differently,
    an_archive_counts_by_landing_time_and_not_by_arrival,
    landed_members_and_corrections_outlast_updates,
]


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    scenario_dirs = {
        scenario: tmp_path_factory.mktemp("scenario") for scenario in SCENARIOS
    }
    with ThreadPoolExecutor(len(SCENARIOS)) as pool:
        return {
            scenario: pool.submit(scenario, spark, base_dir / "raw", base_dir / "out")
            for scenario, base_dir in scenario_dirs.items()
        }


@pytest.mark.parametrize("scenario", SCENARIOS)
def test_scenario(outcomes, scenario):
    outcomes[scenario].result()


def test_update_recovers_from_interrupted_batch_and_prefers_earlier_path(
    spark, tmp_path, monkeypatch
):
    output = tmp_path / "out"
    raw = tmp_path / "raw.parquet"
    append_landed_files(
        raw, 0, {"2025/m.xlsx": make_report(Acre=0.1, Bahia=0.1), "2025/bad.xlsx": b"x"}
    )
    original_change = Dataset.change

    def change_then_fail(dataset, **kwargs):
        original_change(dataset, **kwargs)
        raise RuntimeError("stopped before the batch was marked as done")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Dataset, "change", change_then_fail)
        update(spark, raw, output)

    append_landed_files(
        raw,
        1,
        {
            "2025/a.xlsx": make_report(Acre=None),
            "2025/z.xlsx": make_report(Bahia=0.9, Pará=0.9),
        },
    )
    assert cli.main(["update", "--raw", str(raw), "--output", str(output)]) == 0
    assert collect_progress_values(
        spark.read.parquet(f"{output}/progress.parquet")
    ) == {"Acre": None, "Bahia": 0.1, "Pará": 0.9}
    assert read_parsed_paths(spark, output) == [
        "2025/bad.xlsx",
        "2025/m.xlsx",
        "2025/a.xlsx",
        "2025/z.xlsx",
    ]


def test_merge_writes_only_changed_rows_and_propagates_to_exports(
    spark, vocabulary, tmp_path, monkeypatch
):
    published_df = make_df(
        spark,
        [make_record(), make_record(state="Acre", report_date=SUMMER_DATE)],
        "published_progress",
    )
    batch_df = make_df(
        spark,
        [make_record(progress_pct=0.9), make_record(state="Pará")],
        "parsed_records",
    )
    merge_records(published_df, batch_df, vocabulary.crop_labels, tmp_path)
    assert collect_tuples(
        spark.read.parquet(*map(str, tmp_path.glob("state/*-changes-*/table"))), "state"
    ) == [("Pará",)]
    assert collect_progress_values(export_dataset(spark, tmp_path, "csv")["csv"]) == {
        "Acre": 0.5,
        "Bahia": 0.5,
        "Pará": 0.5,
    }

    monkeypatch.setattr(dataset_module, "MAX_CHANGES", 2)
    batch_df.write.parquet(f"{tmp_path}/batch")
    assert (
        cli.main(
            ["correct", "--records", f"{tmp_path}/batch", "--output", str(tmp_path)]
        )
        == 0
    )
    dataset = Dataset(spark, tmp_path)
    assert [version.kind for version in dataset.versions.live()] == ["compacted"]

    published_df.write.parquet(f"{tmp_path}/progress.parquet", "overwrite")
    assert collect_progress_values(publish(dataset)) == {
        "Acre": 0.5,
        "Bahia": 0.9,
        "Pará": 0.5,
    }
