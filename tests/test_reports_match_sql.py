"""Test every exact report that has a reference SQL definition on three different datasets.

Broadcast joins are disabled for the edge-case dataset to exercise the large-table code paths.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import LARGE_DATA_CONF, get_physical_plan, settings
from tillframe.catalog import REPORTS
from tillframe.statements import list_statement_names

DEFINITIONS = {name: name for name in REPORTS if name in list_statement_names()}


@pytest.fixture(scope="module", params=["medium_data", "awkward_data", "empty_data"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, folder, awkward_data):
    """Run reports concurrently for speed and return a future per report.

    Each future holds the report's rows and executed plan, or the exception it raised.
    """

    def run_report(name):
        report_df = REPORTS[name](spark, folder)
        return report_df.toArrow(), get_physical_plan(report_df)

    conf_overrides = LARGE_DATA_CONF if folder == awkward_data else {}
    with settings(spark, conf_overrides), ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_report, name) for name in DEFINITIONS}


def test_plans_have_no_cross_joins_python_udfs_or_forced_broadcasts(
    results, folder, awkward_data
):
    forbidden_nodes = ["CartesianProduct", "NestedLoopJoin", "EvalPython"]
    forbidden_nodes += ["BroadcastExchange"] if folder == awkward_data else []
    plans = {name: future.result()[1] for name, future in results.items()}
    assert [
        (name, node)
        for name in plans
        for node in forbidden_nodes
        if node in plans[name]
    ] == []
