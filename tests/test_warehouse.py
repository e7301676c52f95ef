"""Tests for atomic commits, partition pruning and cleanup that preserves other writers' files."""

from contextlib import suppress
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, date_add, expr, isnull, lit, raise_error

from tests.compare import collect_sorted_rows, settings
from tillframe.session import (
    materialize,
    run_concurrently,
    scratch_folder,
    scratch_scope,
)
from tillframe.sources.folders import Folder
from tillframe.sources.warehouse import ConcurrentWriteError, Warehouse, open_warehouse


def test_replace_append_and_notes_are_visible_to_new_reader(spark, tmp_path):
    Warehouse(spark, tmp_path).commit(
        replace={"a": spark.range(2), "b": spark.range(3)}
    )
    Warehouse(spark, tmp_path).commit(
        replace={"a": spark.range(0)}, append={"b": spark.range(1)}, notes={"batch": 2}
    )
    reopened = Warehouse(spark, tmp_path)
    assert reopened.row_counts("abc") == {
        "a": 0,
        "b": 4,
        "c": 0,
    } and reopened.notes == {"batch": 2}
    for name in "ab":
        assert collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/{name}")
        ) == collect_sorted_rows(reopened.read(name))


@pytest.mark.parametrize("renames", range(1, 9))
def test_commit_interrupted_during_renames_is_atomic_and_recoverable(
    spark, tmp_path, monkeypatch, renames
):
    def make_range(*bounds):
        return spark.range(*bounds, numPartitions=1)

    def assert_commit_applied(read_table):
        assert [collect_sorted_rows(read_table(name)) for name in "ab"] == [
            [(7,)],
            [(0,), (2,), (8,)],
        ]

    def move_or_interrupt(*args):
        if next(remaining_moves, None) is None:
            raise InterruptedError
        original_move(*args)

    Warehouse(spark, tmp_path).commit(replace={"a": make_range(3), "b": make_range(3)})
    original_move = Folder.move
    remaining_moves = iter(range(renames))
    with monkeypatch.context() as patch, suppress(InterruptedError):
        patch.setattr(Folder, "move", move_or_interrupt)
        Warehouse(spark, tmp_path).commit(
            replace={"a": make_range(7, 8)},
            remove={"b": make_range(1, 2)},
            append={"b": make_range(8, 9)},
        )
    assert_commit_applied(Warehouse(spark, tmp_path).read)
    open_warehouse(spark, tmp_path)
    assert_commit_applied(lambda name: spark.read.parquet(f"{tmp_path}/{name}"))


def test_commit_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "a").mkdir()
    with pytest.raises(FileExistsError):
        Warehouse(spark, tmp_path).commit(replace={"a": spark.range(1)})


def test_remove_rewrites_only_files_with_matching_rows(spark, tmp_path, as_if_large):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.commit(replace={"a": spark.range(0, 40, 1, 4)})
    files_before = set(tmp_path.glob("a/*.parquet"))
    warehouse.commit(remove={"a": spark.range(35, 99)})
    assert collect_sorted_rows(warehouse.read("a")) == collect_sorted_rows(
        spark.range(35)
    )
    assert len(files_before & set(tmp_path.glob("a/*.parquet"))) == 3


def test_failed_write_commits_no_tables(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.commit(replace={"a": spark.range(2)})
    failing_df = spark.range(1).filter(isnull(raise_error("broken on purpose")))
    with pytest.raises(Exception, match="broken on purpose"):
        warehouse.commit(replace={"a": spark.range(9), "b": failing_df})
    reopened = Warehouse(spark, tmp_path)
    assert reopened.names == ["a"] and reopened.read("a").count() == 2
    assert spark.read.parquet(f"{tmp_path}/a").count() == 2
    assert any("/_staged/a-" in folder for folder in reopened.unused_folders())


def test_concurrent_write_is_rejected(spark, tmp_path):
    first_writer = Warehouse(spark, tmp_path)
    second_writer = Warehouse(spark, tmp_path)
    first_writer.commit(notes={"by": "one"})
    with pytest.raises(ConcurrentWriteError):
        second_writer.commit(notes={"by": "other"})
    assert Warehouse(spark, tmp_path).notes == {"by": "one"}


def test_append_rejects_schema_mismatch(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.commit(append={"a": spark.range(1)})
    with pytest.raises(ValueError, match="columns and types"):
        warehouse.commit(append={"a": spark.range(1).toDF("other")})


def test_compaction_and_cleanup_limit_file_and_commit_counts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillframe.sources.warehouse.COMPACT_EVERY", 4)
    warehouse = Warehouse(spark, tmp_path)
    for start in range(13):
        warehouse.commit(append={"a": spark.range(start, start + 1, 1, 1)})
        assert len(warehouse.read("a").inputFiles()) < 4
    assert collect_sorted_rows(warehouse.read("a")) == collect_sorted_rows(
        spark.range(13)
    )
    warehouse.discard_own_superseded()
    assert (
        len(list(tmp_path.glob("_commits/*.json"))) == 2
        and not warehouse.unused_folders()
    )


def test_cleanup_deletes_only_own_superseded_files(spark, tmp_path):
    Warehouse(spark, tmp_path).commit(replace={"a": spark.range(1)})
    warehouse = Warehouse(spark, tmp_path)
    warehouse.commit(replace={"a": spark.range(2)})
    warehouse.commit(replace={"a": spark.range(3)})
    warehouse.discard_own_superseded()
    (other_writer_folder,) = [
        folder for folder in warehouse.unused_folders() if "/a-" in folder
    ]
    assert (
        spark.read.parquet(other_writer_folder).count() == 1
        and warehouse.read("a").count() == 3
    )


def test_date_range_read_prunes_month_partitions(spark, tmp_path):
    dates_df = spark.range(120).select(
        date_add(lit(date(2024, 1, 1)), col("id").cast("int")).alias("day")
    )
    warehouse = Warehouse(spark, tmp_path)
    for _ in range(2):
        warehouse.commit(append={"days": dates_df}, dated_by={"days": "day"})
    boundary_months_df = warehouse.read_months(
        "days", dates_df.filter("month(day) IN (1, 4)")
    )
    assert boundary_months_df.count() == 2 * (31 + 29)
    # Deliberately corrupt the out-of-range files so the read fails unless they are pruned.
    out_of_range_files = tmp_path.glob("days/stored_month=2024-0[14]-01/*.parquet")
    assert len([file.write_bytes(b"unreadable") for file in out_of_range_files]) == 4
    actual = warehouse.read_dates("days", date(2024, 2, 29), date(2024, 3, 1))
    assert (
        collect_sorted_rows(actual)
        == [(date(2024, 2, 29),)] * 2 + [(date(2024, 3, 1),)] * 2
    )


def test_skewed_month_partition_is_written_by_multiple_tasks(spark, tmp_path):
    skewed_df = spark.range(0, 200_000, 1, 8).withColumn(
        "day", expr("DATE '2024-01-01' + int(id div 199999) * 40")
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}):
        Warehouse(spark, tmp_path).commit(
            replace={"days": skewed_df}, dated_by={"days": "day"}
        )
    assert len(list(tmp_path.glob("days/stored_month=2024-01-01/*.parquet"))) >= 4
    assert len(list(tmp_path.glob("days/stored_month=2024-02-01/*.parquet"))) == 1


def test_materialize_writes_to_shared_checkpoint_directory(spark):
    (file,) = materialize(spark.range(5).coalesce(1), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file
    assert scratch_folder(spark, "x") != scratch_folder(spark, "x")


def test_run_concurrently_preserves_input_order(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), range(12)) == list(
        range(12)
    )


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    def materialize_to_file(num_rows):
        return Path(
            materialize(spark.range(num_rows).coalesce(1), "numbers").inputFiles()[0][
                5:
            ]
        )

    unscoped_file = materialize_to_file(1)
    with scratch_scope(spark):
        scoped_files = [
            materialize_to_file(2),
            *run_concurrently(spark, materialize_to_file, [3, 4]),
        ]
        assert all(file.exists() for file in scoped_files)
    assert unscoped_file.exists() and not any(file.exists() for file in scoped_files)
