"""Helpers for comparing Spark results against reference SQL queries run in DuckDB."""

import math
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb

# Disable broadcast joins and shuffle partition coalescing so that small tables follow the same
# execution paths as large ones. As an extra check, use a time zone far from UTC.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
}


@contextmanager
def settings(spark, overrides):
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def run_duckdb_query(data_dir, sql):
    """Run ``sql`` against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_rows(result):
    """Return the rows of a DataFrame or Arrow table as tuples, preserving order."""
    return list(
        zip(*[column.to_pylist() for column in _to_arrow(result).columns], strict=True)
    )


def collect_sorted_rows(result):
    """Return the rows of a result, sorted with nulls first."""
    return sorted(
        collect_rows(result),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_matches_sql(result, data_dir, sql):
    """Assert that ``result`` has the query's columns, types and rows. Only doubles use a tolerance."""
    actual = _to_arrow(result)
    expected = run_duckdb_query(data_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"


def _to_arrow(result):
    return result.toArrow() if hasattr(result, "toArrow") else result


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_mtimes(directory):
    """Map each file under ``directory`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def collect_stage_metrics(spark, action):
    """Call ``action`` and return the metrics of the Spark stages it ran."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def max_shuffle_write_records(stages):
    return max(stage.shuffleWriteRecords() for stage in stages)


def max_avg_shuffle_records_per_task(stages):
    """Return the highest per-task average of shuffle records read in any stage."""
    return max(
        stage.shuffleReadRecords() / max(stage.numTasks(), 1) for stage in stages
    )
