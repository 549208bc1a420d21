"""Test that every batch job with a SQL spec returns exactly the same result as that spec."""

import pytest

from payweave.plans.catalog import discover_batch_jobs
from payweave.plans.specs import load_spec_sql
from payweave.session import settings
from tests.support import STRESS_SETTINGS, compare_with_sql, get_selected_jobs

JOBS = discover_batch_jobs()
EXACT_JOBS = {name: job for name, job in JOBS.items() if load_spec_sql(job)}


@pytest.fixture(scope="module", params=["awkward_dir", "sample_dir", "empty_dir"])
def outcomes(request, spark):
    tables_dir = request.getfixturevalue(request.param)
    with settings(spark, STRESS_SETTINGS if request.param == "awkward_dir" else {}):
        return compare_with_sql(
            spark, get_selected_jobs(request, EXACT_JOBS), tables_dir
        )


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_its_sql(name, outcomes):
    outcomes[name].result()
