"""Tests for keyed Parquet tables and scratch tables."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from airtally.sources import scratch
from airtally.sources.filesystem import OwnedParquetFolder
from airtally.sources.tables import (
    ParquetTable,
    TableSpec,
    add_up,
    keep_least,
    keep_newest,
)
from tests.support import create_df, collect_sorted_rows

SCORES_TABLE = TableSpec("scores", {"key": "string"}, {"score": "bigint"})


@pytest.fixture
def scores(spark):
    return lambda **values: create_df(spark, values.items(), "key string, score bigint")


def test_unwritten_table_is_empty_with_declared_schema(store):
    store.table(SCORES_TABLE).truncate()

    assert store.read(SCORES_TABLE).dtypes == [("key", "string"), ("score", "bigint")]
    assert collect_sorted_rows(store.read(SCORES_TABLE)) == []


@pytest.mark.parametrize(
    ("rule", "merged"), [(keep_newest, 5), (keep_least, 2), (add_up, 7)]
)
def test_upsert_applies_merge_rule_and_preserves_unmatched_rows(
    store, scores, rule, merged
):
    table = store.table(replace(SCORES_TABLE, merge=rule))

    table.upsert(scores(a=1, b=2))
    table.upsert(scores(b=5, c=6))

    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", merged), ("c", 6)]


def test_upsert_overwrites_existing_value_with_null(store, scores):
    store.table(SCORES_TABLE).upsert(scores(a=1))
    store.table(SCORES_TABLE).upsert(scores(a=None))

    assert collect_sorted_rows(store.read(SCORES_TABLE)) == [("a", None)]


def test_reload_and_truncate_leave_earlier_snapshots_readable(store, scores):
    table = store.table(SCORES_TABLE)
    table.upsert(scores(a=1))
    first_snapshot_df = table.read()
    table.reload(scores(b=2))
    second_snapshot_df = table.read()
    table.truncate()

    assert (
        collect_sorted_rows(first_snapshot_df),
        collect_sorted_rows(second_snapshot_df),
        collect_sorted_rows(table.read()),
    ) == ([("a", 1)], [("b", 2)], [])


def test_failed_write_leaves_table_unchanged(spark, store, scores):
    table = store.table(SCORES_TABLE)
    table.upsert(scores(a=1))
    score = when(col("id") == 3, raise_error("lost")).otherwise(col("id"))
    failing_df = spark.range(4).select(
        col("id").cast("string").alias("key"), score.alias("score")
    )

    with pytest.raises(PySparkException, match="lost"):
        table.reload(failing_df)
    assert collect_sorted_rows(table.read()) == [("a", 1)]

    table.upsert(scores(b=2))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_repeated_upserts_are_compacted(store, scores, monkeypatch):
    monkeypatch.setattr(ParquetTable, "FOLD_EVERY", 3)
    table = store.table(replace(SCORES_TABLE, merge=add_up))

    for i in range(1, 14):
        table.upsert(scores(always=1, **{f"k{i % 2}": i}))

    assert collect_sorted_rows(table.read()) == [("always", 13), ("k0", 42), ("k1", 49)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3


def test_writer_removes_only_its_own_outdated_subfolders(store, scores, monkeypatch):
    monkeypatch.setattr(ParquetTable, "READER_GRACE_SECONDS", 0)
    store.table(SCORES_TABLE).reload(scores(a=1))
    table = store.table(SCORES_TABLE)
    for score in (2, 3, 4):
        table.reload(scores(a=score))
    table.upsert(scores(b=5))

    last_write_ids = sorted(
        int(path.name.split("-")[-1]) for path in Path(table.folder).iterdir()
    )
    assert last_write_ids == [1, 4, 5]
    assert table.outdated_folders() == [f"{table.folder}/writes-000000001-000000001"]
    assert collect_sorted_rows(table.read()) == [("a", 4), ("b", 5)]


def test_owned_parquet_folder_rejects_existing_path(scores, tmp_path):
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        OwnedParquetFolder(scores(a=1), str(tmp_path))


def test_iteration_state_retains_only_latest_version(scores):
    state = scratch.IterationState("test")
    first_df = state.advance(scores(a=1))
    first_files = first_df.inputFiles()
    second_df = state.advance(first_df.withColumn("score", col("score") + 1))

    assert collect_sorted_rows(second_df) == [("a", 2)]
    assert not any(Path.from_uri(file).exists() for file in first_files)


def create_stub_session(master: str, conf: dict) -> SimpleNamespace:
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_scratch_path_uses_configured_checkpoint_dir():
    session = create_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})

    assert scratch.new_scratch_path(session, "job").startswith(
        "hdfs:///shared/airtally/job-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(create_stub_session(master, {}), "job")
