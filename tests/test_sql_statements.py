"""Test that every exact query matches the result of its reference SQL statement on DuckDB."""

import pytest

from creditroll.cli import available_queries
from creditroll.specs import statement_path
from tests.helpers import assert_matches_sql, physical_plan

QUERIES = available_queries()
EXACT_QUERIES = [
    name for name, query in QUERIES.items() if statement_path(query).exists()
]
PUBLISHED_QUERIES = [
    name
    for name in EXACT_QUERIES
    if QUERIES[name].__module__ == "creditroll.jobs.queries"
]
EMPTY_INPUT_QUERIES = [
    "person_category_rollup",
    "profession_decade_report",
    "summary_feed",
    "credits_sorted_by_year",
    "missing_value_profile",
    "profession_pairs",
    "people_upsert",
    "collaboration_components",
    "degrees_of_separation",
    "stream_pending_credits",
]


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_large_data_code_paths_match_sql_on_messy_catalog(
    spark, messy_dir, as_if_large, name
):
    plan = physical_plan(assert_matches_sql(spark, QUERIES[name], messy_dir))
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if node in plan
    ]


@pytest.mark.parametrize("name", PUBLISHED_QUERIES)
def test_query_matches_sql_on_sample_catalog(spark, sample_dir, name):
    assert_matches_sql(spark, QUERIES[name], sample_dir)


@pytest.mark.parametrize("name", EMPTY_INPUT_QUERIES)
def test_query_matches_sql_on_empty_catalog(spark, empty_dir, name):
    assert_matches_sql(spark, QUERIES[name], empty_dir)
