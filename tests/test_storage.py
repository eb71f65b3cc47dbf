"""Tests that table writes are atomic and idempotent, and that a run deletes only its own files."""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import assert_true, col

from farehouse.errors import SetupError, WriteConflict
from farehouse.storage import files, scratch
from farehouse.storage.table import Batch, Table
from tests.support.tables import to_sorted_tuples


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), partition_by="day")


@pytest.fixture
def rows(spark):
    return spark.range(4).selectExpr("id", "concat('0', id % 2) AS day")


def test_reading_unbuilt_table_raises(table):
    with pytest.raises(SetupError, match="has not been built"):
        table.read()


def test_write_is_not_visible_until_committed(table, rows):
    table.create(rows.schema)
    staged_files = table.write_files(rows)
    assert table.read().count() == 0 and len(table.retired_folders()) == 2
    table.commit(staged_files)
    assert (
        to_sorted_tuples(table.read()) == to_sorted_tuples(rows)
        and table.retired_folders() == []
    )


def test_failed_replace_preserves_existing_rows(table, rows):
    table.replace(rows)
    with pytest.raises(Exception, match="on purpose"):
        table.replace(rows.where(assert_true(col("id") < 3, "on purpose").isNull()))
    assert to_sorted_tuples(table.read()) == to_sorted_tuples(rows)


def test_failed_task_attempts_leave_no_partial_output(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor went away")

    df = spark.range(0, 100, 1, 2).selectExpr("id", "'01' AS day")
    unpartitioned_table = Table(spark, table.path)
    unpartitioned_table.append(df.mapInArrow(fail_first_attempt, df.schema))
    assert to_sorted_tuples(unpartitioned_table.read()) == to_sorted_tuples(df)


def test_compacting_appends_preserves_rows(spark, rows, tmp_path):
    log_table = Table(spark, str(tmp_path))
    for batch_number in range(3):
        log_table.append(rows, Batch("writer", batch_number))
        log_table.merge_appends(above=2)
    assert (
        len(log_table.folders()) == 1
        and log_table.read().count() == 12
        and log_table.holds(Batch("writer", 2))
    )


def test_append_is_idempotent_per_writer_and_batch(spark, table, rows):
    for batch_id in [
        Batch("a", 0),
        Batch("a", 1),
        Batch("a", 1),
        Batch("a", 0),
        Batch("b", 0),
    ]:
        Table(spark, table.path, partition_by="day").append(rows, batch_id)
    assert table.read().count() == 12


def test_empty_partition_overwrite_leaves_other_partitions_untouched(table, rows):
    table.replace(rows)
    untouched_folders = table.folders(["01"])
    table.replace_partitions(["00"], rows.limit(0))
    assert table.folders() == untouched_folders and to_sorted_tuples(
        table.read(), "id"
    ) == [(1,), (3,)]


def test_rewrite_preserves_concurrent_append_and_rejects_conflicting_rewrite(
    table, rows
):
    table.append(rows)
    snapshot = table.current()
    rewritten_files, conflicting_files = (
        table.write_files(table.read_files(snapshot)) for _ in range(2)
    )
    table.append(rows)
    table.commit(rewritten_files, replacing=snapshot)
    with pytest.raises(WriteConflict):
        table.commit(conflicting_files, replacing=snapshot)
    assert table.read().count() == 8


def test_sweep_deletes_only_folders_from_current_run(table, rows, monkeypatch):
    table.replace(rows)
    previous_run_folders = table.folders()
    monkeypatch.setattr(files, "_made_in_this_run", set())
    table.replace(rows)
    current_run_folders = table.folders()
    table.replace(rows)
    table.sweep()
    assert not any(Path(folder).exists() for folder in current_run_folders)
    assert table.retired_folders() == previous_run_folders
    assert to_sorted_tuples(table.read()) == to_sorted_tuples(rows)


def test_caller_owned_path_is_never_deleted(spark, tmp_path):
    owned_path = files.allocate_unique_path(str(tmp_path), "own-")
    files.create_directory(spark, owned_path)
    for path in (str(tmp_path), f"{owned_path}/.."):
        files.delete_if_owned(spark, path)
    assert Path(owned_path).exists()


def test_two_writers_cannot_publish_same_commit(spark, tmp_path):
    files.write_text_atomically(spark, f"{tmp_path}/1.json", "first")
    with pytest.raises(WriteConflict):
        files.write_text_atomically(spark, f"{tmp_path}/1.json", "second")
    assert files.read_text(spark, f"{tmp_path}/1.json") == "first"


def test_materialize_writes_to_shared_checkpoint_dir(spark, rows):
    checkpoint_dir = scratch.get_checkpoint_dir(spark).removeprefix("file:")
    stored_paths = scratch.materialize(rows).inputFiles()
    assert stored_paths and all(checkpoint_dir in path for path in stored_paths)
