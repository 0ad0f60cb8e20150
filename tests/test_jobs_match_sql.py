"""Compare each job that has a reference SQL query against that query's result."""

import importlib
import importlib.util

import pytest

from quakesift.jobs import JOBS
from tests.support import (
    with_large_table_strategy,
    assert_same_rows,
    get_physical_plan,
    run_sql,
)

pytestmark = pytest.mark.side_by_side


def _get_reference_sql(name: str) -> str | None:
    module = f"{JOBS[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


REFERENCE_SQL_BY_JOB = {
    name: statement for name in JOBS if (statement := _get_reference_sql(name))
}


@pytest.mark.parametrize("name", REFERENCE_SQL_BY_JOB)
def test_job_matches_sql_on_sample_tables(spark, small_dir, name):
    result = JOBS[name](spark, small_dir)
    plan = get_physical_plan(result)
    assert not any(
        slow_op in plan
        for slow_op in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        )
    )
    assert_same_rows(result, run_sql(REFERENCE_SQL_BY_JOB[name], small_dir))


@pytest.mark.parametrize("name", REFERENCE_SQL_BY_JOB)
@with_large_table_strategy
def test_job_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    assert_same_rows(
        JOBS[name](spark, awkward_dir), run_sql(REFERENCE_SQL_BY_JOB[name], awkward_dir)
    )
