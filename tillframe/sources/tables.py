"""Read the retail tables from any supported source using their declared schemas."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillframe.model import SCHEMAS
from tillframe.sources.folders import Folder
from tillframe.sources.warehouse import Warehouse


class Tables:
    """Lazy access to the retail tables by attribute or key. Each is opened once, on first use.

    ``shared`` holds precomputed intermediate results for reuse across reports.
    """

    def __init__(
        self,
        open_table: Callable[[str], DataFrame],
        has_table: Callable[[str], bool],
        shared: Mapping[str, DataFrame] | None = None,
    ):
        self._open_table = cache(open_table)
        self._has_table = has_table
        self.shared = dict(shared or {})

    def __contains__(self, name: str) -> bool:
        return self._has_table(name)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def sharing(self, **results: DataFrame) -> Tables:
        return Tables(self._open_table, self._has_table, self.shared | results)

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the given tables replaced, dropping potentially stale shared results."""
        return Tables(
            lambda name: overrides[name] if name in overrides else self[name],
            self._has_table,
        )


Source = str | os.PathLike | Warehouse | Tables | Mapping[str, DataFrame]


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a source or has the wrong type."""


def table_path(folder: str | os.PathLike, name: str) -> str:
    """Return the path of a table's Parquet file or directory within a snapshot folder."""
    return f"{os.fspath(folder).rstrip('/')}/{name}.parquet"


def require_schema(df: DataFrame, name: str) -> DataFrame:
    """Validate ``df`` against the schema of table ``name`` and select the declared columns."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in SCHEMAS[name]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")
    return df.select(SCHEMAS[name].names)


def read_table(
    spark: SparkSession,
    name: str,
    path: str,
    file_format: str = "parquet",
    verify: bool = False,
) -> DataFrame:
    """Read Parquet or ORC files using the declared schema of table ``name``.

    By default, Spark fills missing columns with nulls. With ``verify``, the file schema is
    validated first, and a missing column or type mismatch raises :class:`SchemaMismatchError`.
    """
    reader = spark.read.format(file_format)
    if verify:
        return require_schema(reader.load(path), name)
    return reader.schema(SCHEMAS[name]).load(path)


def open_tables(spark: SparkSession, source: Source, verify: bool = False) -> Tables:
    """Return a :class:`Tables` accessor for ``source``.

    The source can be a snapshot folder of ``<table>.parquet`` entries, a warehouse or its path, or
    a mapping from table names to DataFrames.
    """
    if isinstance(source, Tables) and not verify:
        return source
    if (
        isinstance(source, str | os.PathLike)
        and (warehouse := Warehouse(spark, source)).version
    ):
        source = warehouse

    def open_table(name: str) -> DataFrame:
        if isinstance(source, str | os.PathLike):
            return read_table(spark, name, table_path(source, name), verify=verify)
        df = source.read(name) if isinstance(source, Warehouse) else source[name]
        return require_schema(df, name) if verify else df

    def has_table(name: str) -> bool:
        if isinstance(source, str | os.PathLike):
            return Folder(spark, table_path(source, name)).exists("")
        return name in source

    return Tables(open_table, has_table)
