"""LLM test setup. Uses few shuffle partitions because each one starts a Python task."""

import hypothesis
import pytest

from tests.compare import settings

# Background Spark activity makes per-example timings unreliable, so disable timing checks.
hypothesis.settings.register_profile(
    "unhurried", deadline=None, suppress_health_check=[hypothesis.HealthCheck.too_slow]
)
hypothesis.settings.load_profile("unhurried")


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
