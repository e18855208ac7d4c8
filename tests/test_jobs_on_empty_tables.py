"""Every job handles empty input tables."""

import pytest

from lobbyflow.catalog import JOBS
from lobbyflow.sources.tables import INPUT_TABLES
from tests.support.jobs import JOBS_WITH_REFERENCE_SQL, TABLE_JOBS
from tests.support.results import assert_matches_reference
from tests.support.tables import DataFolder

EMPTY_INPUT_ROW_COUNTS = {
    "engagement_counters_stream": 1,
    "watermark_bound_tuning": 9,
    "engagement_projection": 93,
    "login_forecast": 168,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    folder = DataFolder(tmp_path_factory.mktemp("empty"))
    for table in INPUT_TABLES:
        folder.add(table, [])
    return folder.path


@pytest.fixture(scope="module")
def results(spark, empty_dir, for_each_job):
    return for_each_job(lambda job: JOBS[job](spark, empty_dir).toArrow())


@pytest.mark.parametrize("job", TABLE_JOBS)
def test_result_is_empty_or_zero(results, empty_dir, job):
    result = results[job].result()
    assert result.num_rows == EMPTY_INPUT_ROW_COUNTS.get(job, 0)
    if job in JOBS_WITH_REFERENCE_SQL:
        assert_matches_reference(result, job, empty_dir)
