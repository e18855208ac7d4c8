"""Jobs stay correct on ties, boundary values and dirty data, with hot keys split and broadcasts disabled."""

import pytest

from lobbyflow.catalog import JOBS
from tests.support.jobs import JOBS_WITH_REFERENCE_SQL
from tests.support.results import assert_matches_reference


@pytest.fixture(scope="module")
def results(strained_spark, awkward_dir, for_each_job):
    return for_each_job(lambda job: JOBS[job](strained_spark, awkward_dir).toArrow())


@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
def test_result_matches_reference_sql(results, awkward_dir, job):
    result = results[job].result()
    assert result.num_rows
    assert_matches_reference(result, job, awkward_dir)
