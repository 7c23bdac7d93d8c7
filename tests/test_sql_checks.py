"""Each job with check SQL returns exactly the rows the SQL returns."""

import pytest
from helpers import bag, data_dir, duck

from slotwright.plans import jobs
from slotwright.plans.sql_checks import SQL


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, name, sf):
    d = data_dir(sf)
    got = getattr(jobs, name)(spark, d)
    want = duck(d).execute(SQL[name]).fetchall()
    rows = got.collect()
    assert len(rows) == len(want)
    assert bag(rows) == bag(want)
