"""Run NumPy code over DataFrame partitions in size-limited batches of text."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextvars import Context
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit

from tillframe.llm.arrays import flatten_binary_array, find_runs
from tillframe.session import scratch_folder
from tillframe.sources.folders import Folder

Batches = Iterator[pa.RecordBatch]

# Target bytes of text a task processes at once. Texts are never split, so a slice may be larger.
SLICE_BYTES = 2 << 20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE_NAME = "tillframe-tasks.zip"
_ship_library_lock = threading.Lock()


def prepare_session(spark: SparkSession) -> None:
    """Ship this library to the executors and cap the Arrow batch size unless already configured.

    With Spark's default, large text batches are held in multiple copies outside the executor heap.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, SLICE_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors. Subsequent calls are no-ops."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _ship_library_lock:
        # If the package is not a directory, it came from an archive spark-submit already shipped.
        if not package_dir.is_dir() or any(
            path.endswith(_ARCHIVE_NAME) for path in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for file in package_dir.rglob("*.py"):
                archive.writestr(
                    file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
                )
        # Create the archive outside any scratch scope, since executors added later also need it.
        folder = Context().run(scratch_folder, spark, "code")
        Folder(spark, folder).write(_ARCHIVE_NAME, buffer.getvalue())
        sc.addPyFile(f"{folder}/{_ARCHIVE_NAME}")


def encode_utf8(text: Column | str = "text") -> Column:
    """Cast a text column to binary for task input, aliased to ``text``. Nulls become empty."""
    return coalesce(text, lit("")).cast("binary").alias("text")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that depends on this library."""

    def run_with_system_pool(batches: Batches) -> Batches:
        _use_system_memory_pool()
        return func(batches)

    prepare_session(df.sparkSession)
    return df.mapInArrow(run_with_system_pool, schema)


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches so that each holds about ``SLICE_BYTES`` in its ``text`` column."""
    for batch in batches:
        for start, length in _compute_slice_ranges(batch["text"]):
            yield batch.slice(start, length)


def apply_text_udf(
    spark: SparkSession,
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply ``func`` to slices of the binary ``text`` column as an Arrow UDF of ``return_type``."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        _use_system_memory_pool()
        return pa.concat_arrays(
            [func(texts.slice(*span)) for span in _compute_slice_ranges(texts)]
        )

    prepare_session(spark)
    # Marked nondeterministic so Spark does not duplicate the call in every filter on its result.
    return arrow_udf(apply_to_slices, return_type).asNondeterministic()(text)


def sum_partition_vectors(
    df: DataFrame, aggregate_partition: Callable[[Batches], np.ndarray], length: int
) -> np.ndarray:
    """Sum the vectors of size ``length`` that ``aggregate_partition`` returns for each partition.

    The sum runs as a Spark aggregation, so the driver collects one vector regardless of task count.
    """

    def emit_nonzero_entries(batches: Batches) -> Batches:
        vector = aggregate_partition(batches)
        indices = np.flatnonzero(vector)
        yield pa.record_batch(
            {"place": indices, "value": vector[indices].astype(np.float64)}
        )

    partial_sums = map_batches(df, emit_nonzero_entries, "place long, value double")
    sums = partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(length)
    total[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return total


def _use_system_memory_pool() -> None:
    """Use the system allocator, since Arrow's retains freed memory and workers run many tasks."""
    pa.set_memory_pool(pa.system_memory_pool())


def _compute_slice_ranges(texts: pa.Array) -> Iterable[tuple[int, int]]:
    _, offsets = flatten_binary_array(texts)
    return zip(*find_runs(offsets[:-1] // SLICE_BYTES), strict=True)
