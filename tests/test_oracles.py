"""Each query with reference SQL returns the same rows as that SQL, on a regular and an odd folder."""

import pytest
from compare import assert_same_rows, duck_result, rows_of

from tributary.plans import queries as Q
from tributary.plans.oracles import oracle_queries

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    result = getattr(Q, name)(spark, base)
    cols = result.columns
    got = rows_of(result.toPandas(), cols)
    want = rows_of(duck_result(base, oracle_queries()[name]), cols)
    assert_same_rows(got, want, f"{name} on {folder}")
