"""Check each exact query against its reference SQL, using sample data mixed with edge-case rows."""

import pytest

from tests.comparing import assert_matches_sql, load_reference_sql
from txnflow.registry import get_all_queries

EXACT_QUERIES = {
    name: query
    for name, query in get_all_queries().items()
    if load_reference_sql(query)
}


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(spark, odd_data, name):
    query = EXACT_QUERIES[name]
    assert_matches_sql(query(spark, str(odd_data)), query, odd_data)
