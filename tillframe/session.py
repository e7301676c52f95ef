"""Spark session setup, shared scratch storage and session-dependent utilities."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning only: these settings do not affect job results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting lines when every orders partition fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Many reports have identical initial stages; these settings let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Capturing the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Skip the _SUCCESS marker when completion is tracked elsewhere, saving one file per folder.
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

CONCURRENT_JOBS = 8

_scope_folders: ContextVar[list[str] | None] = ContextVar("scope_folders", default=None)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings.

    If ``master`` is omitted, the master configured by spark-submit is used.
    """
    builder = SparkSession.builder.appName("tillframe").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared ``spark.checkpoint.dir``.

    If no checkpoint directory is set, only local sessions fall back to a temporary folder. On a
    cluster, a node-local folder would be lost if its node failed.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _create_temp_folder()
    folder = f"{root.rstrip('/')}/{sc.applicationId}/{label}-{uuid.uuid4().hex}"
    if (tracked_folders := _scope_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


@cache
def _create_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='tillframe-')}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track scratch folders created in this context and delete them on exit.

    Results must be consumed before the context exits. Outside a scope, scratch folders are
    retained like Spark checkpoints, because DataFrames may still read from them.
    """
    tracked_folders: list[str] = []
    token = _scope_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in tracked_folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(
    df: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a scratch folder and return a DataFrame that reads it back.

    This truncates the lineage and survives executor loss. The Parquet copy also enables column
    pruning downstream and gives Spark accurate size statistics for join planning.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, label)
    df.write.options(**NO_SUCCESS_FILE).partitionBy(*partition_by).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that small jobs do not leave the cluster idle.

    Results are returned in the order of ``items``. An exception propagates to the caller and
    cancels any jobs that have not started.
    """
    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    try:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
