"""Tests that output tables stay consistent across interrupted writes and reruns."""

import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import StreamingSource, assert_matches_sql, stopping_at
from tillwatch.plans import duckdb_sql as sql
from tillwatch.plans import history, ingestion
from tillwatch.sinks.tables import (
    SEED_BATCH_ID,
    AppendTable,
    SnapshotTable,
    UpsertTable,
)
from tillwatch.sources.tables import create_small_dataframe
from tillwatch.workspace import (
    materialize,
    resolve_output_folder,
    prepare_checkpoint_folder,
)


def make_key_value_df(spark, **values):
    return create_small_dataframe(
        spark, list(values.items()), {"key": "string", "value": "int"}
    )


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.append(make_key_value_df(spark, a=1), 0)
    with stopping_at("batch=1"):
        table.append(make_key_value_df(spark, b=2), 1)
    assert spark.read.parquet(str(tmp_path)).count() == 1
    table.append(make_key_value_df(spark, b=2), 1)
    table.append(make_key_value_df(spark, b=3), 1)
    assert sorted(table.read().collect()) == [("a", 1), ("b", 2)]


def test_snapshot_table_expires_only_its_own_old_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(SnapshotTable, "KEPT_VERSIONS", 2)
    SnapshotTable(spark, str(tmp_path)).replace(make_key_value_df(spark, earlier_run=0))
    table = SnapshotTable(spark, str(tmp_path))
    for value in (1, 2, 3):
        table.replace(make_key_value_df(spark, a=value))
    assert table.read().collect() == [("a", 3)]
    assert sorted(os.listdir(tmp_path)) == ["version=0", "version=2", "version=3"]


def test_upsert_results_are_unchanged_by_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(UpsertTable, "MERGE_EVERY", 2)
    monkeypatch.setattr(UpsertTable, "ROWS_PER_BUCKET", 1)
    table = UpsertTable(spark, str(tmp_path), ["key"])
    expected = {"kept": -1, "hot": -1}
    table.upsert(make_key_value_df(spark, **expected), SEED_BATCH_ID)
    for batch_id in range(7):
        changes = {"hot": batch_id, f"new{batch_id % 4}": batch_id}
        table.upsert(make_key_value_df(spark, **changes), batch_id)
        assert sorted(table.read(before=batch_id).collect()) == sorted(expected.items())
        expected |= changes
    assert sorted(table.read().collect()) == sorted(expected.items())
    matched_df = table.find(
        make_key_value_df(spark, hot=0, kept=0, new3=0, absent=0), before=7
    )
    assert dict(matched_df.collect()) == {"hot": 6, "kept": -1, "new3": 3}


def test_single_key_lookup_prunes_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(UpsertTable, "ROWS_PER_BUCKET", 100)
    table = UpsertTable(spark, f"{tmp_path}/a table", ["doc_id"], search_by="trans_num")
    documents_df = spark.range(6_400).selectExpr(
        "id doc_id", "hex(id div 2) trans_num", "0 v"
    )
    table.upsert(documents_df, SEED_BATCH_ID)
    table.upsert(documents_df.where("doc_id < 21").withColumn("v", F.lit(1)), 0)
    matched_df = table.find(spark.sql("SELECT 'A' AS trans_num"), before=1)
    assert sorted(matched_df.collect()) == [(20, "A", 1), (21, "A", 0)]
    assert (len(matched_df.inputFiles()), len(table.read().inputFiles())) == (2, 65)


def test_compaction_bounds_files_read_and_directories_retained(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"])
    file_counts = []
    for batch_id in range(50):
        table.upsert(
            make_key_value_df(spark, hot=batch_id, **{f"new{batch_id}": batch_id}),
            batch_id,
            size=2,
        )
        file_counts.append(len(table.read().inputFiles()))
    assert max(file_counts) == 13 and len(os.listdir(tmp_path)) <= 16
    assert dict(table.read().collect()) == {
        "hot": 49,
        **{f"new{n}": n for n in range(50)},
    }


@pytest.mark.parametrize(
    "job, statement, write",
    [
        (history.append_history, sql.APPENDED_HISTORY, "history/batch=1"),
        (history.upsert_history, sql.UPSERTED_HISTORY, "store/batch=1"),
    ],
    ids=["append", "upsert"],
)
def test_growing_backlog_is_applied_exactly_once(
    spark, awkward_data, tmp_path, job, statement, write
):
    backlog = StreamingSource(awkward_data, tmp_path / "data", ["inlet_requests"])
    output_dir = f"{tmp_path}/out"
    backlog.deliver(files=1)
    job(spark, backlog.path, output_dir)
    backlog.deliver()
    with stopping_at(write):
        job(spark, backlog.path, output_dir)
    job(spark, backlog.path, output_dir)
    assert_matches_sql(job(spark, backlog.path, output_dir), statement, awkward_data)


def test_interrupted_merge_keeps_previous_snapshot_current(
    spark, awkward_data, tmp_path
):
    row_count = ingestion.merge_exports_into_transactions(
        spark, awkward_data, str(tmp_path)
    ).count()
    with stopping_at("transactions/version=1"):
        ingestion.merge_exports_into_transactions(spark, awkward_data, str(tmp_path))
    assert SnapshotTable(spark, f"{tmp_path}/transactions").read().count() == row_count


def test_temporary_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert resolve_output_folder(spark, None).startswith(checkpoint_dir)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        prepare_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
