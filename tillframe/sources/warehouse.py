"""A directory of Parquet tables with atomic multi-table commits.

Each table is a plain Parquet directory, named after the table, that any tool can read::

    <root>/<table>/[stored_month=<first day>/]part-*.parquet

Spark commits one directory at a time, but a load must replace thirteen tables atomically, and a
batch must be committed together with the record that it was applied. New files are therefore
written to ``_staged`` first. A small file in ``_commits`` then records the commit. Only after that
are the staged files renamed into place and the files they supersede moved to ``_retired``.

A run that fails before the commit changes nothing. If it fails during the renames, this class
still reads the committed state, and the next writer completes the renames. Paths may be on any
Hadoop-compatible file system. Only one job at a time may write to a warehouse.
"""

from __future__ import annotations

import json
import os
import threading
import uuid
from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillframe.functions.dates import month_start
from tillframe.operators.joins import prune_for_join
from tillframe.session import NO_SUCCESS_FILE, run_concurrently, scratch_folder
from tillframe.sources.folders import Folder

# An append triggers small-file compaction when the table's write count is a multiple of this.
COMPACT_EVERY = 32
SMALL_FILE_BYTES = 32 << 20

_COMMITS = "_commits"
_STAGED = "_staged"
_RETIRED = "_retired"
_MONTH, _FILE = "stored_month", "stored_file"


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the warehouse after this one opened it."""


class _TableChange(NamedTuple):
    """Rows that replace the files in ``supersedes``, or the whole table if it is None."""

    rows: DataFrame
    supersedes: list[str] | None


class Warehouse:
    """Reads and writes the tables under ``root``. Re-read a table after any job modifies it."""

    def __init__(self, spark: SparkSession, root: str | os.PathLike):
        self.spark = spark
        self.root = os.fspath(root).rstrip("/")
        self._folder = Folder(spark, self.root)
        self._lock = threading.RLock()
        commits = self._folder.names_in(_COMMITS, "*.json")
        self._state = {"version": 0, "tables": {}, "notes": {}, "moves": {}}
        if commits:
            self._state = json.loads(self._folder.read(f"{_COMMITS}/{max(commits)}"))
        self._opened_at = self.version
        self._moves = dict(self._state["moves"])
        # Tables written entirely by this instance, and the folders it has retired from them.
        self._own_tables: set[str] = set()
        self._own_retired: list[str] = []

    @property
    def version(self) -> int:
        """Number of commits so far."""
        return self._state["version"]

    @property
    def names(self) -> list[str]:
        return list(self._state["tables"])

    @property
    def notes(self) -> Mapping[str, Any]:
        """Metadata that jobs recorded with their commits, such as the batches they have applied."""
        return self._state["notes"]

    def __contains__(self, name: str) -> bool:
        return name in self._state["tables"]

    def writes(self, name: str) -> int:
        """Return the number of writes to a table since, and including, its last full overwrite."""
        return self._table(name)["writes"] if name in self else 0

    def read(self, name: str) -> DataFrame:
        return self._scan(name).drop(_MONTH, _FILE)

    def read_dates(self, name: str, start: date, end: date) -> DataFrame:
        """Read rows dated from ``start`` to ``end`` inclusive, pruning other month partitions."""
        pruned_df = self._scan(name).filter(
            col(_MONTH).between(start.replace(day=1), end)
        )
        return pruned_df.filter(col(self._dated_by(name)).between(start, end)).drop(
            _MONTH, _FILE
        )

    def read_months(self, name: str, dates_df: DataFrame) -> DataFrame:
        """Read the month partitions that cover the dates in the single-column ``dates_df``."""
        return self._scan_months(name, dates_df.toDF(self._dated_by(name))).drop(
            _MONTH, _FILE
        )

    def row_counts(self, names: Iterable[str]) -> dict[str, int]:
        """Count the stored rows of each table in a single job. Missing tables count as 0."""
        counts = dict.fromkeys(names, 0)
        if existing := [name for name in counts if name in self]:
            tagged_dfs = [
                self._scan(name).select(lit(name).alias("name")) for name in existing
            ]
            counts.update(
                reduce(DataFrame.union, tagged_dfs).groupBy("name").count().collect()
            )
        return counts

    def commit(
        self,
        *,
        replace: Mapping[str, DataFrame] | None = None,
        remove: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        dated_by: Mapping[str, str] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically overwrite, delete from and append to tables, and record ``notes``.

        ``remove`` gives the keys of the rows to delete; the first key column must be an integer.
        Only files containing matching rows are rewritten. ``dated_by`` maps a new or replaced table
        to the date column used to partition it by month.
        """
        changes = {name: _TableChange(df, None) for name, df in (replace or {}).items()}
        delete_from = [name for name in remove or {} if name in self]
        deletes = run_concurrently(
            self.spark, lambda name: self._without(name, remove[name]), delete_from
        )
        changes |= {
            name: change
            for name, change in zip(delete_from, deletes, strict=True)
            if change
        }
        for name, df in (append or {}).items():
            if name in changes:
                changes[name] = changes[name]._replace(
                    rows=changes[name].rows.unionByName(df)
                )
            else:
                changes[name] = _TableChange(df, [] if name in self else None)
        if changes or notes:
            self._apply(changes, dated_by or {}, notes or {})
        for name in append or {}:
            if self.writes(name) % COMPACT_EVERY == 0:
                self.compact(name)

    def compact(self, name: str) -> None:
        """Compact the small files created by appends to a table. Large files are not rewritten."""
        sizes = self._folder.data_files(name)
        if (
            len(
                small_files := [
                    file for file, size in sizes.items() if size < SMALL_FILE_BYTES
                ]
            )
            > 1
        ):
            df = self._load(name, name, small_files).drop(_MONTH, _FILE)
            compacted_df = df if self._table(name)["dated_by"] else df.hint("rebalance")
            self._apply({name: _TableChange(compacted_df, small_files)}, {}, {})

    def complete(self) -> None:
        """Finish any pending renames from the latest commit."""
        with self._lock:
            for name in list(self._moves):
                self._move_into_place(name, **self._moves[name])
                del self._moves[name]

    def discard_own_superseded(self) -> None:
        """Delete retired files written by this instance, keeping those written by other runs."""
        with self._lock:
            while self._own_retired:
                self._folder.delete(self._own_retired.pop())

    def unused_folders(self) -> list[str]:
        """List retired and orphaned folders for a retention policy to expire while no job writes."""
        pending = {f"{_STAGED}/{move['folder']}" for move in self._moves.values()}
        folders = [
            f"{parent}/{name}"
            for parent in (_RETIRED, _STAGED)
            for name in self._folder.names_in(parent)
        ]
        return [f"{self.root}/{folder}" for folder in folders if folder not in pending]

    def _table(self, name: str) -> dict[str, Any]:
        if name not in self:
            raise KeyError(f"{self.root} has no table {name}")
        return self._state["tables"][name]

    def _dated_by(self, name: str) -> str:
        if not (date_col := self._table(name)["dated_by"]):
            raise ValueError(f"{name} is not stored by date")
        return date_col

    def _load(self, name: str, folder: str, files: Iterable[str] = ("",)) -> DataFrame:
        """Read a table's rows from ``folder`` with their partition month and relative file path."""
        columns = [*self._table(name)["columns"], (_MONTH, "date")]
        base = f"{self.root}/{folder}"
        reader = self.spark.read.schema(
            ", ".join(f"`{column}` {dtype}" for column, dtype in columns)
        )
        df = reader.option("basePath", base).parquet(
            *[f"{base}/{file}" for file in files]
        )
        depth = 2 if self._table(name)["dated_by"] else 1
        return df.selectExpr(
            "*", f"substring_index(_metadata.file_path, '/', -{depth}) {_FILE}"
        )

    def _scan(self, name: str) -> DataFrame:
        move = self._moves.get(name)
        if not move or not self._folder.exists(
            staged_dir := f"{_STAGED}/{move['folder']}"
        ):
            return self._load(name, name)
        if move["supersedes"] is None:
            return self._load(name, staged_dir)
        retained_df = self._load(name, name).filter(
            ~col(_FILE).isin(move["supersedes"])
        )
        return retained_df.union(self._load(name, staged_dir))

    def _scan_months(self, name: str, dates_df: DataFrame) -> DataFrame:
        month_col = month_start(self._dated_by(name)).cast("string")
        months = [
            month
            for (month,) in dates_df.select(month_col).dropna().distinct().collect()
        ]
        return self._scan(name).filter(col(_MONTH).cast("string").isin(months))

    def _without(self, name: str, keys_df: DataFrame) -> _TableChange | None:
        has_date_key = self._table(name)["dated_by"] in keys_df.columns
        table_df = (
            self._scan_months(name, keys_df) if has_date_key else self._scan(name)
        )
        pruned_df = prune_for_join(
            table_df.select(*keys_df.columns, _FILE), keys_df, keys_df.columns
        )
        matched_files_df = (
            pruned_df.join(keys_df, keys_df.columns, "left_semi")
            .select(_FILE)
            .distinct()
        )
        if not (files := [file for (file,) in matched_files_df.collect()]):
            return None
        df = self._load(name, name, files).drop(_MONTH, _FILE)
        return _TableChange(
            df.join(keys_df, keys_df.columns, "left_anti").select(df.columns), files
        )

    def _apply(
        self,
        changes: Mapping[str, _TableChange],
        dated_by: Mapping[str, str],
        notes: Mapping[str, Any],
    ) -> None:
        tables, moves = {}, {}
        for name, (df, supersedes) in changes.items():
            columns = [list(column) for column in df.dtypes]
            tables[name] = {
                "columns": columns,
                "dated_by": dated_by.get(name),
                "writes": 1,
            }
            moves[name] = {
                "folder": f"{name}-{uuid.uuid4().hex}",
                "supersedes": supersedes,
            }
            if supersedes is not None:
                tables[name] = self._table(name) | {"writes": self.writes(name) + 1}
            if columns != tables[name]["columns"]:
                raise ValueError(
                    f"rows appended to {name} must have its columns and types"
                )
            if name not in self and self._folder.exists(name):
                raise FileExistsError(
                    f"{self.root}/{name} is in the way of a new table"
                )

        def stage_table(name: str) -> None:
            df = changes[name].rows
            date_col = tables[name]["dated_by"]
            writer = df.write
            if date_col:
                # Rebalancing writes a small month as one file and splits a large one across many.
                rebalanced_df = df.withColumn(_MONTH, month_start(date_col)).hint(
                    "rebalance", _MONTH
                )
                writer = rebalanced_df.sortWithinPartitions(
                    _MONTH, date_col
                ).write.partitionBy(_MONTH)
            staged_dir = f"{self.root}/{_STAGED}/{moves[name]['folder']}"
            writer.options(**NO_SUCCESS_FILE).parquet(staged_dir)

        run_concurrently(self.spark, stage_table, changes)
        with self._lock:
            self.complete()
            state = {
                "version": self.version + 1,
                "tables": self._state["tables"] | tables,
                "notes": {**self.notes, **notes},
                "moves": moves,
            }
            self._write_commit(state)
            self._state, self._moves = state, dict(moves)
            self.complete()
            for name, move in moves.items():
                if name in self._own_tables:
                    self._own_retired.append(f"{_RETIRED}/{move['folder']}")
                elif move["supersedes"] is None:
                    self._own_tables.add(name)

    def _move_into_place(
        self, name: str, folder: str, supersedes: list[str] | None
    ) -> None:
        """Publish staged files. Safe to retry at any point: the staging folder is removed last."""
        fs = self._folder
        staged_dir = f"{_STAGED}/{folder}"
        retired_dir = f"{_RETIRED}/{folder}"
        if not fs.exists(staged_dir):
            return
        if supersedes is None:
            fs.move(name, retired_dir)
            fs.move(staged_dir, name)
            return
        for file in fs.data_files(staged_dir):
            fs.move(f"{staged_dir}/{file}", f"{name}/{file}")
        for file in supersedes:
            fs.move(f"{name}/{file}", f"{retired_dir}/{file}")
        self._clear_away(staged_dir, self.version)

    def _clear_away(self, path: str, version: int) -> None:
        """Delete ``path`` if this instance committed ``version``; otherwise retire it."""
        if version > self._opened_at:
            self._folder.delete(path)
        else:
            self._folder.move(path, f"{_RETIRED}/commit-{version}/{path}")

    def _write_commit(self, state: dict[str, Any]) -> None:
        version = state["version"]
        temp_path = f"{_COMMITS}/{uuid.uuid4().hex}.draft"
        if max(
            self._folder.names_in(_COMMITS, "*.json"), default=""
        ) >= _commit_filename(version):
            raise ConcurrentWriteError(
                f"{self.root} was changed by another job; run again"
            )
        self._folder.write(temp_path, json.dumps(state).encode())
        self._folder.move(temp_path, f"{_COMMITS}/{_commit_filename(version)}")
        # Keep the previous commit file, since a concurrent reader may have just listed it.
        self._clear_away(f"{_COMMITS}/{_commit_filename(version - 2)}", version - 2)


def _commit_filename(version: int) -> str:
    return f"{version:012}.json"


Target = str | os.PathLike | Warehouse | None


def open_warehouse(spark: SparkSession, target: Target) -> Warehouse:
    """Open the warehouse at ``target`` for writing, or create one in scratch space if None."""
    if not isinstance(target, Warehouse):
        target = Warehouse(
            spark, scratch_folder(spark, "warehouse") if target is None else target
        )
    target.complete()
    return target
