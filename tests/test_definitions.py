"""Test that each job with a SQL definition returns the same result as that query."""

import pytest

from ordertrail.catalog import JOBS
from ordertrail.definitions import has_sql_definition, sql_definition
from ordertrail.plans import closing
from tests.comparison import assert_matches_sql


@pytest.mark.concurrent
@pytest.mark.parametrize("job", list(filter(has_sql_definition, JOBS)))
@pytest.mark.parametrize("data_set", ["sample", "odd", "empty"])
def test_job_matches_sql_definition(spark, data_sets, data_set, job):
    data_dir = data_sets[data_set]
    result_df = getattr(closing, job, JOBS[job])(spark, data_dir)
    assert_matches_sql(result_df, data_dir, sql_definition(job))
