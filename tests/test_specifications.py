"""Tests that job output exactly matches the corresponding SQL specification."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from daybreak.cli import discover_jobs
from daybreak.specs import has_specification, load_specification
from tests.support import assert_matches_sql

JOBS_WITH_SPECS = [name for name in discover_jobs() if has_specification(name)]


@pytest.fixture(scope="module")
def messy_runs(request, spark, messy):
    """Run the selected jobs concurrently, since a single job leaves most cores idle."""
    dependent_tests = (
        item for item in request.session.items if "messy_runs" in item.fixturenames
    )
    job_names = [item.callspec.params["name"] for item in dependent_tests]
    with ThreadPoolExecutor(4) as pool:
        yield {
            n: pool.submit(lambda job: job(spark, messy).toArrow(), discover_jobs()[n])
            for n in job_names
        }


@pytest.mark.parametrize(
    "name",
    [
        "daily_feature_history",
        "features_at_session_start",
        "validate_snapshots",
        "compact_exports",
    ],
)
def test_job_matches_sql_spec_on_sample_data(spark, sample, name):
    assert_matches_sql(discover_jobs()[name](spark, sample), name, sample)
