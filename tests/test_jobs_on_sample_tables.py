"""With default settings, every job that has a reference SQL query returns the same rows as that query."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from lobbyflow.catalog import JOBS
from tests.support.jobs import JOBS_WITH_REFERENCE_SQL
from tests.support.results import assert_matches_reference, get_physical_plan

SLOW_PLAN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
ACTIONS = {
    DataFrame: ("checkpoint", "collect", "toArrow"),
    DataFrameWriter: ("parquet", "text"),
}


def with_slow_plan_check(action):
    def wrapper(target, *args, **kwargs):
        plan = get_physical_plan(
            target if isinstance(target, DataFrame) else target._df
        )
        assert not [operator for operator in SLOW_PLAN_OPERATORS if operator in plan]
        return action(target, *args, **kwargs)

    return wrapper


@pytest.fixture(scope="module")
def results(spark, sample_dir, for_each_job):
    """Yield each job's result, checking every plan it writes, checkpoints or collects for slow operators."""
    with pytest.MonkeyPatch.context() as patched:
        for cls, method_names in ACTIONS.items():
            for name in method_names:
                patched.setattr(cls, name, with_slow_plan_check(getattr(cls, name)))
        yield for_each_job(lambda job: JOBS[job](spark, sample_dir).toArrow())


@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
def test_result_matches_reference_sql(results, sample_dir, job):
    assert_matches_reference(results[job].result(), job, sample_dir)
