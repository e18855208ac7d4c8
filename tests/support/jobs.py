"""Groups of jobs that share the same tests."""

from lobbyflow.catalog import jobs_with_parameters
from lobbyflow.definitions import list_definition_names

TABLE_JOBS = jobs_with_parameters("data_dir")
RESUMABLE_JOBS = jobs_with_parameters("data_dir", "run")
JOBS_WITH_REFERENCE_SQL = [
    name for name in TABLE_JOBS if name in list_definition_names()
]
