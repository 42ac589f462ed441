import random

import numpy as np
import pytest
import regex

from botsieve.llm import queries
from botsieve.llm.decontamination import (
    BenchmarkIndex,
    LeakSearchConfig,
    drop_contaminated,
    weighted_similarity,
    window_fingerprints,
    with_leaks,
)
from botsieve.llm.hamming_index import HammingIndex
from botsieve.llm.words import Words
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    odd_rows,
    get_executed_plan,
    generate_text,
    read_table_rows,
)
from tests.traffic import assert_rows, frame, collect_rows

BENCHMARK_ITEMS = [
    (n, generate_text(f"item {n}", size))
    for n, size in enumerate([3, 14, 14, 60, 90, 300])
]


def make_benchmark_df(spark, items):
    return frame(spark, items, "item_id BIGINT, text STRING")


def tokenize_words(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", text.casefold())


def reference_simhash(hashes):
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def brute_force_leaks(text, items, config):
    words = tokenize_words(text)
    hashes = Words([text]).hashes().tolist()
    for item_id, item in items:
        item_simhash = reference_simhash(Words([item]).hashes().tolist())
        size = len(tokenize_words(item))
        matches = []
        for start in range(max(1, len(words) - size + 1)):
            similarity = weighted_similarity(
                words[start : start + size], tokenize_words(item), 5
            )
            if similarity >= config.min_similarity:
                distance = (
                    reference_simhash(hashes[start : start + size]) ^ item_simhash
                ).bit_count()
                matches += [(-similarity, start)] * (distance <= config.radius)
        if matches:
            yield item_id, min(matches)[1], -min(matches)[0]


def test_query_flags_only_documents_containing_benchmark_items(spark, medium_dir):
    def read_normalized_texts(table_name, id_column):
        rows = read_table_rows(medium_dir, table_name, id_column, "text")
        return [
            (row_id, f" {' '.join(tokenize_words(text))} ") for row_id, text in rows
        ]

    items = read_normalized_texts("benchmark", "item_id")
    texts = read_normalized_texts("documents", "doc_id")
    matches = [
        (doc_id, [n for n, item in items if item in text]) for doc_id, text in texts
    ]
    assert any(item_ids for _, item_ids in matches)
    result = queries.benchmark_leaks(spark, medium_dir).drop("first_word", "similarity")
    assert_rows(
        result,
        [
            (i, bool(item_ids), len(item_ids), min(item_ids, default=None))
            for i, item_ids in matches
        ],
    )


@pytest.mark.parametrize("radius", [3, 7])
def test_leak_search_matches_brute_force(radius):
    config = LeakSearchConfig(radius=radius)
    items = BENCHMARK_ITEMS[:5]
    texts = [
        f"{generate_text(n, n)} {apply_random_edits(items[n % 5][1], n, n % 3)} {generate_text(-n, 9)}"
        for n in range(45)
    ]
    texts += [items[4][1].rsplit(" ", 2)[0], items[3][1][:100], items[3][1][100:]]
    actual = BenchmarkIndex(*zip(*items, strict=True), config).leaks(texts)
    expected = [list(brute_force_leaks(text, items, config)) for text in texts]
    assert any(0.8 <= similarity < 1 for leaks in expected for *_, similarity in leaks)
    assert [sorted(leaks) for leaks in actual] == expected


def leaks_by_similarity_only(text, items, config):
    words = tokenize_words(text)
    for item_id, item in items:
        item_words = tokenize_words(item)
        scores = [
            weighted_similarity(
                words[start : start + len(item_words)], item_words, config.shingle_words
            )
            for start in range(max(1, len(words) - len(item_words) + 1))
        ]
        if max(scores) >= config.min_similarity:
            yield item_id, scores.index(max(scores)), max(scores)


def assert_finds_all_similar_windows(texts, items, config):
    actual = BenchmarkIndex(*zip(*items, strict=True), config).leaks(texts)
    expected = [list(leaks_by_similarity_only(text, items, config)) for text in texts]
    assert any(expected)
    assert [sorted(leaks) for leaks in actual] == expected


@pytest.mark.parametrize(("size", "lost"), [(15, 1), (25, 2), (35, 3), (40, 3)])
def test_detects_truncated_copies_regardless_of_fingerprint(size, lost):
    items = [(n, generate_text((size, n), size)) for n in range(20)]
    texts = []
    for n, item in items:
        truncated = " ".join(item.split()[lost:] if n % 2 else item.split()[:-lost])
        texts += [
            truncated,
            f"{generate_text(n, 6)} {truncated} {generate_text(-n, 6)}",
        ]
    assert_finds_all_similar_windows(texts, items, LeakSearchConfig())


@pytest.mark.parametrize(
    ("shingle_words", "least"), [(1, 0.8), (2, 0.5), (5, 0.2), (5, 1)]
)
def test_search_is_exact_for_short_and_repetitive_texts(shingle_words, least):
    rng = random.Random(0)
    texts = [" ".join(rng.choices(["a", "bb", "cccc"], k=n % 30)) for n in range(90)]
    config = LeakSearchConfig(shingle_words=shingle_words, min_similarity=least)
    assert_finds_all_similar_windows(texts, list(enumerate(texts[:20])), config)


@pytest.mark.parametrize("share_bytes", [10**6, 1500])
def test_handles_edge_case_rows_and_sharded_benchmark(spark, share_bytes):
    uppercase_text = "!! ".join(BENCHMARK_ITEMS[3][1].upper().split())
    long_text = (
        f"{generate_text(1, 40_000)} {BENCHMARK_ITEMS[5][1]}\n“{BENCHMARK_ITEMS[1][1]}”"
    )
    rows = [
        *odd_rows(),
        (1, uppercase_text),
        (None, uppercase_text),
        (2, long_text),
        (2, long_text),
    ]
    benchmark_df = make_benchmark_df(
        spark,
        [
            *BENCHMARK_ITEMS,
            BENCHMARK_ITEMS[1],
            (7, None),
            (8, "..."),
            (None, generate_text(0, 20)),
        ],
    )
    config = LeakSearchConfig(share_bytes=share_bytes)
    leaks_df = with_leaks(
        make_documents_df(spark, rows), benchmark_df, config
    ).selectExpr("doc_id", "inline(leaks)")
    long_text_leaks = [(2, 5, 40_000, 1), (2, 1, 40_300, 1)]
    assert_rows(
        leaks_df, [(1, 3, 0, 1), (None, 3, 0, 1), *long_text_leaks, *long_text_leaks]
    )
    clean_df = drop_contaminated(make_documents_df(spark, rows), benchmark_df, config)
    assert_rows(clean_df, collect_rows(make_documents_df(spark, odd_rows())))


def test_empty_tables(spark):
    assert_rows(
        drop_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ),
        [],
    )
    assert drop_contaminated(
        make_documents_df(spark, BENCHMARK_ITEMS), make_benchmark_df(spark, [])
    ).count() == len(BENCHMARK_ITEMS)


def test_filter_evaluates_udf_once_without_shuffle(spark, small_dir):
    corpus_df = queries.read_corpus_table(spark, small_dir)
    plan = get_executed_plan(
        drop_contaminated(corpus_df, make_benchmark_df(spark, BENCHMARK_ITEMS))
    )
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1


def test_similarity_weights_shingles_by_length_and_frequency():
    assert weighted_similarity(["a", "bb", "ccc"], ["a", "bb", "d"], 2) == 3 / (
        3 + 5 + 3
    )
    assert weighted_similarity(["a"] * 5, ["a"] * 3, 2) == 0.5


@pytest.mark.parametrize("sizes", [[1, 2, 255], [256, 700]])
def test_window_fingerprints_match_reference_simhash(sizes):
    hashes = np.random.default_rng(0).integers(2**64, size=66_300, dtype=np.uint64)
    hashes[8000:8800], hashes[9000:9800] = 2**64 - 1, 0
    batches = list(window_fingerprints(hashes, sizes))
    for size in sizes:
        fingerprints = np.concatenate(
            [batch for length, _, batch in batches if length == size]
        )
        assert len(fingerprints) == len(hashes) - size + 1
        for start in (0, 8000, 9000, 65_535, 65_536, len(fingerprints) - 1):
            assert fingerprints[start] == reference_simhash(
                hashes[start : start + size].tolist()
            )


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_returns_exactly_the_pairs_within_radius(radius):
    rng = random.Random(radius)
    indexed_hashes = [rng.getrandbits(64) for _ in range(30)] * 2
    query_hashes = [
        rng.choice(indexed_hashes)
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(12)))
        for _ in range(2000)
    ]
    expected_pairs = {
        (i, j)
        for i, query in enumerate(query_hashes)
        for j, value in enumerate(indexed_hashes)
        if (query ^ value).bit_count() <= radius
    }
    index = HammingIndex(np.array(indexed_hashes, np.uint64), radius)
    assert index.search(np.array(query_hashes, np.uint64)) == expected_pairs
