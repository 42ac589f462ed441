"""Check that each query with reference SQL returns exactly the same rows as that SQL."""

import pytest

from botsieve.plans.catalog import all_queries, get_reference_sql
from tests.compare import assert_matches_sql
from tests.traffic import assert_rows

QUERIES = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}

JOIN_QUERIES = [
    "windowed_bot_job",
    "event_tagging_job",
    "tag_events_by_event_time",
    "topic_resume_from_commits",
    "registry_import",
    "offender_summary",
    "category_path_surprise",
]


@pytest.mark.parametrize("tables", ["odd", "captured", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(
    side_by_side, odd_dir, small_dir, empty_dir, name, tables
):
    data_dirs = {"odd": odd_dir, "captured": small_dir, "empty": empty_dir}

    def check_query(spark, name, tables):
        query, data_dir = QUERIES[name], data_dirs[tables]
        assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)

    side_by_side(check_query)


@pytest.mark.parametrize("name", JOIN_QUERIES)
def test_query_matches_reference_sql_without_broadcast(
    spark, odd_dir, no_broadcast, name
):
    assert_matches_sql(
        QUERIES[name](spark, odd_dir), get_reference_sql(QUERIES[name]), odd_dir
    )


@pytest.mark.parametrize("name", sorted(set(all_queries()) - set(QUERIES)))
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    side_by_side, empty_dir, name
):
    side_by_side(
        lambda spark, name: assert_rows(all_queries()[name](spark, empty_dir), [])
    )
