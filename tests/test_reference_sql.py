"""Each operator that has a plain-SQL statement of its result must match it, on clean and on odd data."""

import pytest

from classbook.operators.reference_sql import available, reference_sql
from classbook.plans import jobs

from school import assert_same_rows, duck_for, sf_dir

NAMES = available()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request):
    base = sf_dir(request.param)
    return base, duck_for(base)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, dataset, name):
    base, con = dataset
    df = getattr(jobs, name)(spark, base)
    assert_same_rows(df, con, reference_sql(name))
