"""Each job with reference SQL returns the rows DuckDB computes from the same tables."""

import pytest

from tests.compare import assert_same_rows, duck
from wearcast.jobs import catalogue
from wearcast.plans.sql import reference_sql

JOBS = catalogue()

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, scale):
    from tests.conftest import data_dir

    folder = data_dir(scale)
    result = JOBS[name](spark, folder).toPandas()
    expected = duck(SQL[name], folder)
    assert_same_rows(result, expected)
