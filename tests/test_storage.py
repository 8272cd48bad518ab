"""Test scratch tables, output folders and keyed tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from tastemine.scratch import (
    MARK_SUCCESS_KEY,
    fold_materialized,
    materialize,
    materialize_step,
)
from tastemine.session import BackgroundActions, get_checkpoint_dir, with_settings
from tastemine.sinks.keyed_table import KeyedTable
from tastemine.sinks.output import OutputFolder
from tests.helpers import (
    assert_rows_equal,
    table,
    read_output_lines,
    work_done,
    write_text,
)


def get_storage_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


@pytest.fixture
def many_slices(settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "12",
        }
    )


def test_materialize_step_keeps_result_and_deletes_only_its_own_scratch_tables(spark):
    input_df = materialize(spark.range(3))
    scratch_dirs = []

    def step(df):
        doubled = materialize(df.selectExpr("id * 2 AS id"))
        scratch_dirs.append(get_storage_dir(doubled))
        return doubled

    assert_rows_equal(materialize_step(step, input_df), [(0,), (2,), (4,)])
    assert get_storage_dir(input_df).exists() and not scratch_dirs[0].exists()
    assert get_storage_dir(input_df).is_relative_to(
        urlparse(get_checkpoint_dir(spark)).path
    )


def test_fold_materialized_deletes_intermediate_states(spark):
    initial_state = materialize(spark.range(1))
    state_dirs = []

    def step(state, item):
        state_dirs.append(get_storage_dir(state))
        return state.selectExpr(f"id + {item} AS id")

    assert_rows_equal(fold_materialized(step, [1, 2, 3], initial_state), [(6,)])
    assert [path.exists() for path in state_dirs] == [True, False, False]


def test_with_settings_respects_session_config_and_resets_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.pivotMaxValues"
    with with_settings(spark, {configured_key: "77", unset_key: "77"}):
        assert spark.conf.get(configured_key) != spark.conf.get(unset_key) == "77"
    assert spark.conf.get(unset_key, None) is None


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


@pytest.mark.parametrize(("single_file", "n_parts"), [(False, 12), (True, 1)])
def test_write_text_sorts_across_part_files_with_single_header(
    spark, many_slices, tmp_path, single_file, n_parts
):
    df = spark.range(500).selectExpr("499 - id AS n", "string(499 - id) AS line")
    OutputFolder(spark, tmp_path).write_text(
        "out", df, ["n"], header="top", single_file=single_file
    )
    assert read_output_lines(tmp_path / "out") == ["top", *map(str, range(500))]
    assert len(list((tmp_path / "out").glob("part-*"))) == n_parts


def test_rerun_removes_stale_partitions(spark, settings, tmp_path):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    for n_keys in (3, 1):
        df = spark.range(n_keys).selectExpr("id AS key", "id", "'text' AS line")
        OutputFolder(spark, tmp_path).write_text_per_key("out", df, "key", ["id"])
    assert [
        partition_dir.name for partition_dir in (tmp_path / "out").glob("key=*")
    ] == ["key=0"]


def test_does_not_overwrite_non_output_directory(spark, tmp_path):
    (tmp_path / "ratings").mkdir()
    existing_file = Path(write_text(tmp_path / "ratings" / "raw", ["not the job's"]))
    with pytest.raises(FileExistsError):
        OutputFolder(spark, tmp_path).write_table("ratings", spark.range(1))
    assert existing_file.exists()


def test_background_action_exception_propagates(spark):
    with pytest.raises(ZeroDivisionError), BackgroundActions(spark) as background:
        background.start(lambda: 1 / spark.range(0).count())


def test_keyed_table_returns_latest_row_per_key_across_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tastemine.sinks.keyed_table.SNAPSHOT_EVERY", 3)
    keyed_table = KeyedTable(spark, tmp_path, ["key"])
    expected = {}
    for version in range(6):
        changes = {version % 2: version, 10 + version: version}
        keyed_table.commit(table(spark, changes.items(), "key int, value int"))
        expected.update(changes)
        assert_rows_equal(keyed_table.read(), expected.items())
    assert_rows_equal(keyed_table.read(0), [(0, 0), (10, 0)])
    assert_rows_equal(
        keyed_table.read(wanted=table(spark, [(1,), (12,), (99,)], "key int")),
        [(1, 5), (12, 2)],
    )
    with pytest.raises(ValueError, match="version"):
        keyed_table.upsert(keyed_table.read(), 0)


def test_replaced_keys_stay_deleted_across_snapshots_until_reinserted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tastemine.sinks.keyed_table.SNAPSHOT_EVERY", 3)
    keyed_table = KeyedTable(spark, tmp_path, ["id"])
    keyed_table.commit(spark.range(5))
    for version, (upserted_key, expected) in enumerate(
        [(0, [0, 3, 4]), (1, [1, 3, 4]), (2, [2, 3, 4]), (0, [0, 3, 4])], 1
    ):
        keyed_table.upsert(
            spark.range(upserted_key, upserted_key + 1),
            version,
            replaced=spark.range(3),
        )
        assert_rows_equal(
            KeyedTable(spark, tmp_path, ["id"]).read(), [(key,) for key in expected]
        )


def test_keyed_table_works_with_success_markers_disabled(spark, settings, tmp_path):
    settings({MARK_SUCCESS_KEY: "false"})
    keyed_table = KeyedTable(spark, tmp_path, ["id"])
    keyed_table.commit(spark.range(2))
    assert_rows_equal(keyed_table.read(), [(0,), (1,)])


def test_failed_commit_leaves_keyed_table_unchanged(spark, tmp_path):
    keyed_table = KeyedTable(spark, tmp_path, ["id"])
    with pytest.raises(FileNotFoundError):
        keyed_table.read()
    keyed_table.commit(spark.range(2))
    with pytest.raises(PySparkException):
        keyed_table.commit(spark.range(8).selectExpr("100 div (id - 7) AS id"))
    assert_rows_equal(keyed_table.read(), [(0,), (1,)])
    keyed_table.commit(spark.range(1, 3))
    assert_rows_equal(keyed_table.read(), [(0,), (1,), (2,)])


def test_key_lookup_reads_only_matching_buckets(spark, tmp_path):
    df = spark.range(4000).selectExpr("id div 4 AS a", "id % 4 AS b", "-id AS value")
    KeyedTable(spark, tmp_path / "table", ["a", "b"], bucket_rows=200).start_with(
        lambda: df
    )
    keyed_table = KeyedTable(spark, tmp_path / "table", ["a", "b"])
    with work_done(spark, tmp_path) as metrics:
        actual = keyed_table.read(
            wanted=table(spark, [(7,), (7,), (-5,)], "a int")
        ).collect()
    assert_rows_equal(actual, df.filter("a = 7"))
    assert (
        sum(metrics.read) < 800
        and len(list((tmp_path / "table").glob("version=0/bucket_of_20=*"))) == 20
    )
    assert_rows_equal(keyed_table.read(), df)
    assert_rows_equal(keyed_table.read(wanted=df.limit(0)), [])


def test_bucket_count_scales_with_snapshot_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tastemine.sinks.keyed_table.SNAPSHOT_EVERY", 2)
    keyed_table = KeyedTable(spark, tmp_path, ["id"], bucket_rows=10)
    lookup_keys = spark.range(3, 50, 20)
    keyed_table.commit(spark.range(0).selectExpr("id", "'none' AS value"))
    keyed_table.commit(spark.range(10).selectExpr("id", "'old' AS value"))
    keyed_table.commit(spark.range(5, 40).selectExpr("id", "'new' AS value"))
    keyed_table.upsert(
        spark.range(43, 44).selectExpr("id", "'last' AS value"),
        3,
        replaced=spark.range(23, 24),
    )
    assert_rows_equal(keyed_table.read(2, lookup_keys), [(3, "old"), (23, "new")])
    assert_rows_equal(keyed_table.read(wanted=lookup_keys), [(3, "old"), (43, "last")])
    assert len(list(tmp_path.glob("version=2/bucket_of_4=*"))) == 4
