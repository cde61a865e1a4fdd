"""Every job with a SQL statement of its result returns exactly what the SQL returns."""

import pytest

from hiresight import jobs
from hiresight.sql_statements import sql_files, sql_statement
from tests.compare import assert_same, duck

NAMES = sorted(sql_files())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_statement(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    job = getattr(jobs, name)
    assert_same(job(spark, path), duck(path), sql_statement(name))
