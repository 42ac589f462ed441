import hashlib

import pyarrow.parquet as pq
import pytest

from botsieve.llm import queries
from botsieve.llm.exact_dedup import DigestIndex, deduplicate, text_digests
from botsieve.session import overriding
from tests.compare import assert_matches_sql
from tests.llm.brute_force import lower_ascii
from tests.llm.corpus import make_documents_df, odd_rows, get_executed_plan
from tests.traffic import assert_rows


def expected_rows(rows):
    texts = [(doc_id, lower_ascii(text)) for doc_id, text in rows]
    for doc_id, text in texts:
        matching_ids = [
            other_id for other_id, other_text in texts if other_text == text
        ]
        keep_id = max(set(matching_ids) - {None}, default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield doc_id, keep_id, len(matching_ids), doc_id == keep_id, digest


def run_exact_dedup(spark, rows, path, **options):
    result = deduplicate(
        make_documents_df(spark, rows), DigestIndex(spark, str(path)), **options
    )
    return result.drop("row_key")


def test_query_matches_reference_sql(spark, medium_dir):
    result = queries.exact_duplicates(spark, medium_dir)
    assert_matches_sql(result, queries.EXACT_DUPLICATES_SQL, medium_dir)


@pytest.mark.parametrize("loads", [1, 4])
@pytest.mark.parametrize("rows", [odd_rows(), []], ids=["odd", "empty"])
def test_result_is_independent_of_load_count(spark, tmp_path, rows, loads):
    assert_rows(
        run_exact_dedup(spark, rows, tmp_path, loads=loads), expected_rows(rows)
    )


def test_handles_skewed_duplicates_without_broadcast_joins(
    spark, tmp_path, no_broadcast
):
    rows = [(n, "Copy" if n % 3 else f"text {n % 40}") for n in range(300)]
    assert_rows(run_exact_dedup(spark, rows, tmp_path), expected_rows(rows))


def test_index_persists_after_drop_table_and_loads_are_idempotent(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    deduplicate(make_documents_df(spark, [(1, "old"), (2, "OLD")]), index)
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")
    for _ in range(2):
        incremental_df = run_exact_dedup(
            spark, [(7, "Old"), (8, "new"), (9, "new")], tmp_path
        ).drop("text_sha256")
        assert_rows(
            incremental_df, [(7, 2, 1, False), (8, 9, 2, False), (9, 9, 2, True)]
        )
    assert_rows(
        DigestIndex(spark, str(tmp_path)).entries().select("keep_id"), [(2,), (9,)]
    )
    with pytest.raises(ValueError, match="has 3 buckets"):
        DigestIndex(spark, str(tmp_path), buckets=5)


def test_load_uses_sort_merge_join_without_shuffling_bucketed_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=5)
    digests_df = text_digests(
        spark.range(500).selectExpr("id AS doc_id", "string(id) AS text")
    )
    index.add(digests_df)
    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in tmp_path.rglob("*.parquet")
    ]
    assert len(digests_per_file) == 5
    assert all(digests == sorted(digests) for digests in digests_per_file)
    with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = get_executed_plan(index.unseen(digests_df))
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert "Exchange" not in plan[plan.index("Range") :]
    assert "Python" not in plan and "Arrow" not in plan


def test_bucket_count_scales_with_corpus_without_changing_results(spark, tmp_path):
    corpus_df = make_documents_df(spark, odd_rows())
    index = DigestIndex.sized_for(corpus_df, f"{tmp_path}/large", per_bucket=5)
    assert index.buckets == -(-len(odd_rows()) // 5)
    assert DigestIndex(spark, f"{tmp_path}/large").buckets == index.buckets
    assert (
        DigestIndex.sized_for(make_documents_df(spark, []), f"{tmp_path}/empty").buckets
        < index.buckets
    )
    assert_rows(
        deduplicate(corpus_df, index).drop("row_key"), expected_rows(odd_rows())
    )
