"""Every report that has reference SQL returns the same rows as DuckDB running it."""

import os

import pytest

from thermofleet.plans import reports
from thermofleet.plans.sql import reference_sql
from tests.compare import assert_same

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, scale):
    location = os.path.join(data_root, scale)
    if not os.path.isdir(location):
        pytest.skip(f"no {scale} tables")
    job = getattr(reports, name, None)
    if job is None:
        pytest.skip(f"{name} is not a plain report")
    assert_same(job(spark, location), location, SQL[name])
