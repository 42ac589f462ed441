from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from botsieve.llm import queries, token_counts
from botsieve.llm.encoding import tokenizer_file
from tests.llm.corpus import (
    generate_edge_case_texts,
    make_documents_df,
    odd_rows,
    generate_text,
    read_table_rows,
)
from tests.traffic import assert_rows, collect_rows


@pytest.fixture(scope="module")
def model_path():
    return tokenizer_file(queries.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def tokens(model_path):
    model = SentencePieceProcessor(model_file=model_path)
    return lambda text: len(model.encode(text or ""))


def test_query_counts_match_sentencepiece(spark, medium_dir, tokens):
    texts = dict(read_table_rows(medium_dir, "documents", "doc_id", "text"))
    rows = collect_rows(queries.document_token_counts(spark, medium_dir))
    assert sorted(row[0] for row in rows) == sorted(texts)
    assert any(over_limit for *_, over_limit, _ in rows)
    for doc_id, *metrics, prefix_length in rows:
        text = texts[doc_id]
        assert metrics == [len(text.encode()), tokens(text), tokens(text) > 4096]
        assert tokens(text[:prefix_length]) <= 4096
        assert prefix_length == len(text) or tokens(text[: prefix_length + 1]) > 4096


def test_prefix_counts_match_encoding_each_prefix(model_path, tokens):
    texts = [
        *generate_edge_case_texts(1500),
        generate_text(0, 150),
        " " * 70,
        "a" * 200,
        "internationalization " * 2,
    ]
    counter = token_counts.PrefixCounter(Path(model_path).read_bytes())
    expected = [
        [tokens(text[:size]) for size in range(len(text) + 1)] for text in texts
    ]
    for _ in range(2):
        assert counter.count(pa.array(texts)).to_pylist() == expected


def test_handles_edge_case_rows(spark, model_path, tokens):
    counts_df = token_counts.prefix_token_counts(
        make_documents_df(spark, odd_rows()), model_path
    )
    expected = [(i, len((text or "").encode()), tokens(text)) for i, text in odd_rows()]
    assert_rows(
        counts_df.select("doc_id", "n_bytes", token_counts.total_tokens()), expected
    )
    assert_rows(
        token_counts.prefix_token_counts(make_documents_df(spark, []), model_path), []
    )


def test_stored_counts_support_longest_prefix_and_token_count_lookups(
    spark, tmp_path, model_path, tokens
):
    text = "An international 😀 understanding"
    counts = [tokens(text[:size]) for size in range(len(text) + 1)]
    assert counts != sorted(counts)
    counts_df = token_counts.prefix_token_counts(
        make_documents_df(spark, [(1, text)]), model_path
    )
    counts_df.write.parquet(f"{tmp_path}/counts")
    limit = F.col("limit")
    result = (
        spark.read.parquet(f"{tmp_path}/counts")
        .withColumn("limit", F.explode(F.sequence(F.lit(0), F.lit(40))))
        .select(
            limit,
            token_counts.longest_prefix(limit),
            token_counts.tokens_of_prefix(limit),
        )
    )
    expected = [
        (
            n,
            max(size for size, count in enumerate(counts) if count <= n),
            tokens(text[:n]),
        )
        for n in range(41)
    ]
    assert_rows(result, expected)
