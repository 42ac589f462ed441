import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from botsieve.llm import queries
from botsieve.sources.folders import store
from tests.llm import brute_force
from tests.llm.corpus import SCHEMA, make_documents_df, odd_rows, generate_text
from tests.llm.test_toxicity import insulting
from tests.traffic import arrow_table, assert_rows, collect_rows

BENCHMARK_ITEM = generate_text("item", 25)
CLEAN_DOCS = [(n, generate_text(n, 60)) for n in range(1000, 1400)]
TOXIC_DOCS = [(n, insulting(n)) for n in range(2000, 2100)]
INJECTED_DOCS_BY_STAGE = {
    "toxicity": TOXIC_DOCS,
    "exact_dedup": [(1, CLEAN_DOCS[0][1].upper()), (2, CLEAN_DOCS[1][1])],
    "simhash_near_dedup": [(3000, CLEAN_DOCS[2][1].replace(" ", "\n"))],
    "decontamination": [
        (
            3001,
            f"{generate_text('before', 40)} {BENCHMARK_ITEM} {generate_text('after', 40)}",
        )
    ],
}


def write_input_tables(data_dir, rows, labels, items):
    tables = {
        "documents": arrow_table(rows, SCHEMA),
        "labels": arrow_table(labels, "doc_id BIGINT, toxic INT"),
        "benchmark": arrow_table(items, "item_id BIGINT, text STRING"),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    rows = [
        *CLEAN_DOCS,
        *(
            row
            for injected_docs in INJECTED_DOCS_BY_STAGE.values()
            for row in injected_docs
        ),
    ]
    labels = [
        *((n, 0) for n, _ in CLEAN_DOCS),
        *((n, 1) for n, _ in TOXIC_DOCS),
        (1, None),
        (None, 1),
    ]
    return write_input_tables(
        tmp_path_factory.mktemp("planted"), rows, labels, [(0, BENCHMARK_ITEM)]
    )


def test_each_stage_drops_only_its_injected_documents(spark, planted_dir):
    docs_df = queries.read_corpus_table(spark, planted_dir)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = store(stage(spark, docs_df, planted_dir), name)
        assert filtered_df.dtypes == docs_df.dtypes
        assert_rows(
            filtered_df, set(collect_rows(docs_df)) - set(INJECTED_DOCS_BY_STAGE[name])
        )
        docs_df = filtered_df


def test_pipeline_packs_clean_documents_end_to_end(spark, planted_dir):
    pieces_df = corpus_pipeline.run(spark, planted_dir)
    tokenized_docs = [
        (n, brute_force.token_ids(text, queries.PACKING_TOKENIZER))
        for n, text in CLEAN_DOCS
    ]
    assert_rows(
        pieces_df["doc_id", "ids_crc32"],
        [(n, brute_force.checksum(ids)) for n, ids in tokenized_docs],
    )


def edge_case_rows_after_stage(stage):
    rows = odd_rows()
    if stage == "exact_dedup":
        sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0))
        return {
            brute_force.lower_ascii(text): (i, text) for i, text in sorted_rows
        }.values()
    if stage == "simhash_near_dedup":
        groups = zip(rows, brute_force.near_duplicates(rows), strict=True)
        return {
            row for row, (doc_id, _, component_id) in groups if doc_id == component_id
        }
    return rows


@pytest.mark.parametrize("name", INJECTED_DOCS_BY_STAGE)
def test_stage_handles_edge_case_rows_and_preserves_columns(
    spark, planted_dir, no_broadcast, name
):
    docs_df = make_documents_df(spark, odd_rows())
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, planted_dir)
    assert filtered_df.columns == docs_df.columns
    assert_rows(
        filtered_df,
        collect_rows(make_documents_df(spark, edge_case_rows_after_stage(name))),
    )


def test_packs_edge_case_rows(spark, planted_dir):
    pieces_df = corpus_pipeline.pack(
        spark, make_documents_df(spark, odd_rows()), planted_dir
    )
    assert_rows(
        pieces_df.filter("start = 0").select("doc_id"), [row[:1] for row in odd_rows()]
    )


def test_empty_tables_produce_no_pieces(spark, tmp_path):
    assert_rows(
        corpus_pipeline.run(spark, write_input_tables(tmp_path, [], [], [])), []
    )
