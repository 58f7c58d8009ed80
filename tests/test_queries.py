"""Check every built-in query that can be expressed in SQL against its reference SQL."""

import pytest

from feedwarden.queries import (
    deliveries,
    launches,
    nested,
    profiles,
    raw_text,
    trends,
    verifications,
)
from tests.comparison import assert_matches_sql, queries_with_sql
from tests.helpers import physical_plan

QUERIES = queries_with_sql(
    deliveries, launches, nested, profiles, raw_text, trends, verifications
)
UNSCALABLE_OPERATORS = (
    "Python",
    "Pandas",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
)


@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_query_matches_reference_sql(spark, tables, query, sql):
    result_df = query(spark, tables)
    plan = physical_plan(result_df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert_matches_sql(result_df, sql, tables)
