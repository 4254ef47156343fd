"""Tests for row numbering, salted groups, connected components and merge-on-read tables."""

import random
import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    raise_error,
    spark_partition_id,
    when,
)

from fieldpace.operators import (
    analogs,
    components,
    curves,
    groups,
    ranking,
    similar_sheets,
)
from fieldpace.operators.components import find_connected_components
from fieldpace.operators.groups import broadcast_if_small, with_group_size_and_min
from fieldpace.operators.ranking import with_global_row_number, with_group_row_number
from fieldpace.sources import archives, trees, workbooks
from fieldpace.sources.formats import save
from fieldpace.sources.stored import MergeOnReadTable
from fieldpace.storage import Scratch, exists, get_scratch_dir
from tests.support.tables import collect_tuples


@pytest.fixture
def skewed(spark, many_partitions):
    """Return 3,000 rows where a third have the hot key 0 and every other key has two rows."""
    id_col = col("id")
    return spark.range(3000).select(
        when(id_col % 3 == 0, 0).otherwise(floor(id_col / 3) + 1).alias("key"), id_col
    )


def test_rows_are_numbered_across_partitions_and_written_in_order(
    spark, skewed, tmp_path, monkeypatch
):
    monkeypatch.setattr(ranking, "NAMED_TASKS", 5)
    save(with_global_row_number(skewed, [desc("id")]), tmp_path, "numbered")
    part_files = sorted(tmp_path.glob("numbered.parquet/part-*"))
    rows = [
        (row.position, row.id)
        for path in part_files
        for row in spark.read.parquet(str(path)).collect()
    ]
    assert len(part_files) == 5
    assert rows == list(enumerate(reversed(range(3000)), 1))
    assert with_global_row_number(skewed.filter("id < 0"), ["id"]).count() == 0


def test_group_row_numbers_and_aggregates_handle_skewed_keys(skewed):
    row_numbers = collect_tuples(
        with_group_row_number(skewed, ["key"], ["id"], "place"), "id", "place"
    )
    assert row_numbers == [(n, n % 3 or n // 3 + 1) for n in range(3000)]
    group_stats = collect_tuples(
        with_group_size_and_min(skewed, ["key"], "id"),
        "id",
        "group_size",
        "group_least",
    )
    assert group_stats == [
        (n, 2, n // 3 * 3 + 1) if n % 3 else (n, 1000, 0) for n in range(3000)
    ]


def test_only_tables_known_to_be_small_are_broadcast(spark):
    small_df = spark.range(10)
    large_df = spark.range(10**9)
    unknown_size_df = spark.createDataFrame([(1,)], "id long")
    assert [
        broadcast_if_small(df) is df for df in (small_df, large_df, unknown_size_df)
    ] == [False, True, True]


def test_finds_chain_and_star_components_across_tasks(spark):
    nodes = [f"f{n:03d}" for n in range(300)]
    shuffled = random.Random(1).sample(nodes, len(nodes))
    edges = [(1, *pair) for pair in zip(shuffled, shuffled[1:])] + [
        (2, *pair) for pair in zip(nodes, nodes[2:])
    ]
    edges += [(3, node, nodes[-1]) for node in nodes[5:-1]]
    components_df = find_connected_components(
        spark.createDataFrame(edges, "publisher_id long, path string, other string"),
        links_per_task=120,
    )
    expected = [(1, node, "f000") for node in nodes] + [
        (2, node, nodes[n % 2]) for n, node in enumerate(nodes)
    ]
    assert collect_tuples(components_df) == expected + [
        (3, node, "f005") for node in nodes[5:]
    ]


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with Scratch(spark) as scratch:
        staged_df = scratch.stage(spark.range(2))
        assert collect_tuples(staged_df) == [(0,), (1,)]
        staged_files = staged_df.inputFiles()
    assert staged_files and not any(exists(spark, path) for path in staged_files)


def test_skew_safe_join_distributes_hot_key_without_broadcast(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(groups, "is_small", lambda _: False)
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS value").hint("merge")
    joined_df = groups.skew_safe_join(
        skewed.hint("merge"), lookup_df, ["key"], ["id"], "left"
    )
    rows = collect_tuples(
        joined_df.withColumn("task", spark_partition_id()), "key", "value", "task"
    )
    assert len(rows) == 3000 and all(
        value == (-key if key < 500 else None) for key, value, _ in rows
    )
    assert len({partition_id for key, _, partition_id in rows if key == 0}) == 8


def test_merge_on_read_table_is_unchanged_by_replays_and_failed_writes(spark, tmp_path):
    schema = "key int, value string"
    table = MergeOnReadTable(spark, str(tmp_path), schema, ["key"], max_changes=2)
    expected = {}
    assert collect_tuples(table.read()) == []
    for batch_id, changes in enumerate(
        [{1: "a", 2: "a"}, {2: None}, {3: "c"}, {1: "d"}, {3: "e"}]
    ):
        table.upsert(spark.createDataFrame(list(changes.items()), schema), batch_id)
        expected |= changes
        assert collect_tuples(table.read()) == sorted(expected.items())
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2

    table.upsert(spark.createDataFrame([(1, "replayed")], schema), 4)
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("value", raise_error("stopped").cast("string"))
        )
    assert collect_tuples(table.read()) == sorted(expected.items())


def test_cluster_requires_shared_checkpoint_dir():
    checkpoint_dirs = []
    mock_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(conf={}, sparkContext=mock_context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///scratch"}, sparkContext=mock_context
    )
    assert (
        [get_scratch_dir(configured_session)] == checkpoint_dirs == ["hdfs:///scratch"]
    )


def test_executor_helpers_unpickle_without_package_installed():
    helpers = [
        workbooks._decode_workbook,
        archives._split_archive,
        trees._list_top_level,
        trees.save_file,
        components._contract_edges,
    ]
    helpers += [
        curves._fit_logistic,
        curves._fit_isotonic,
        similar_sheets._band_keys,
        analogs._find_nearest_neighbors,
    ]
    unpickle_script = "import pickle, sys; sys.modules['fieldpace'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(helpers),
        check=True,
    )
