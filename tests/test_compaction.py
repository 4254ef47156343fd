"""Tests for dataset compaction, which must touch only changed month partitions. All files are synthetic."""

import random
from datetime import date

from pyspark.sql.functions import col, lit, when

from fieldpace.plans.rebuilding import rebuild
from fieldpace.sources import dataset as dataset_module
from fieldpace.sources.dataset import Dataset
from fieldpace.streaming.updating import update
from tests.support.landing import SUMMER_DATE, collect_progress_values, make_report
from tests.support.tables import make_df, make_record, collect_tuples
from tests.support.workbooks import read_tree, write_tree


def test_table_matches_reference_dict_across_changes_compaction_and_replace(
    spark, tmp_path, monkeypatch
):
    def make_changes_df(values: dict[date, float | None]):
        records = [
            make_record() | {"report_date": day, "progress_pct": value}
            for day, value in values.items()
        ]
        action = when(col("progress_pct").isNull(), "deleted").otherwise("updated")
        return make_df(spark, records, "published_progress").withColumns(
            {"changed_by": lit("merge"), "action": action}
        )

    monkeypatch.setattr(dataset_module, "MAX_CHANGES", 2)
    dataset, expected, rng, changed_partitions, compaction_count = (
        Dataset(spark, tmp_path),
        {},
        random.Random(0),
        set(),
        0,
    )
    report_dates = [date(2025, month, day) for month in range(1, 7) for day in (1, 15)]
    for step in range(11):
        values = {
            day: rng.choice([None, step / 100, step / 50])
            for day in rng.sample(report_dates, 2)
        }
        if step == 6:
            dataset.replace(table=make_changes_df(values))
            expected, changed_partitions = values, set()
        else:
            dataset.change(table=make_changes_df(values))
            expected, changed_partitions = expected | values, changed_partitions | {
                f"month={day:%Y-%m}" for day in values
            }
        if dataset.compact():
            [version] = dataset.versions.live()
            assert {
                folder.name
                for folder in tmp_path.glob(f"state/{version.name}/table/month=*")
            } == changed_partitions
            changed_partitions = set()
            compaction_count = compaction_count + 1
        expected_rows = sorted(
            (day, value) for day, value in expected.items() if value is not None
        )
        assert (
            collect_tuples(dataset.read(), "report_date", "progress_pct")
            == expected_rows
        )
    assert compaction_count == 4


def test_compaction_skips_unchanged_partitions_and_does_not_restore_deleted_duplicates(
    spark, tmp_path, monkeypatch
):
    raw_dir = tmp_path / "raw"
    output_dir = tmp_path / "out"
    spring_date = date(2025, 3, 2)
    files = {
        "2025/old.xlsx": make_report(SUMMER_DATE, Acre=0.1),
        "2025/a.xlsx": make_report(Bahia=0.2),
    }
    write_tree(
        raw_dir,
        files
        | {
            "2025/b.xlsx": make_report(Bahia=0.9),
            "2025/c.xlsx": make_report(spring_date, Pará=0.3),
        },
    )
    rebuild(spark, raw_dir, output_dir)
    # Corrupt two files to delete their records: an unpublished duplicate and the only file in its month.
    write_tree(raw_dir, {"2025/b.xlsx": b"damaged", "2025/c.xlsx": b"damaged"})
    update(spark, raw_dir, output_dir)

    july_files = {
        path: data
        for path, data in read_tree(output_dir / "state").items()
        if "2025-07" in path
    }
    write_tree(output_dir / "state", dict.fromkeys(july_files, b"damaged"))
    monkeypatch.setattr(dataset_module, "MAX_CHANGES", 1)
    dataset = Dataset(spark, output_dir)
    assert july_files and dataset.compact()

    write_tree(output_dir / "state", july_files)
    assert collect_progress_values(dataset.read()) == {"Acre": 0.1, "Bahia": 0.2}
    assert collect_tuples(dataset.read("records"), "path") == [
        ("2025/a.xlsx",),
        ("2025/old.xlsx",),
    ]
