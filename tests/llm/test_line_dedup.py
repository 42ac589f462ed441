import random
from itertools import chain

import pytest

from botsieve.llm import queries
from botsieve.llm.line_dedup import Chunker, remove_repeated_chunks
from tests.llm.corpus import make_documents_df, odd_rows, generate_text, read_table_rows
from tests.traffic import assert_rows, collect_rows

PASSAGE = [f"é {generate_text(n, 6)}" for n in range(60)]


def unique_lines(seed, count):
    return [generate_text((seed, n), 5) for n in range(count)]


def sequential_line_dedup(rows, chunker):
    seen = set()
    for doc_id, text in sorted(rows):
        data, removed_lines, n_removed_chunks = text.encode(), set(), 0
        for start, stop, _ in chunker.chunks(text):
            if data[start:stop] in seen:
                removed_lines.update(
                    range(data.count(b"\n", 0, start), data.count(b"\n", 0, stop) + 1)
                )
                n_removed_chunks += 1
            seen.add(data[start:stop])
        deduped_text = "\n".join(
            line for n, line in enumerate(text.split("\n")) if n not in removed_lines
        )
        yield doc_id, deduped_text, n_removed_chunks, len(data) - len(
            deduped_text.encode()
        )


def chunk_texts(lines):
    text = "\n".join(lines)
    return [text.encode()[start:stop] for start, stop, _ in Chunker().chunks(text)]


def test_query_matches_sequential_dedup(spark, medium_dir):
    rows = read_table_rows(medium_dir, "documents", "doc_id", "text")
    expected = list(sequential_line_dedup(rows, Chunker()))
    assert any(n_removed_chunks for _, _, n_removed_chunks, _ in expected)
    assert_rows(queries.repeated_line_chunks(spark, medium_dir), expected)


@pytest.mark.parametrize("hash_bits", [63, 2])
def test_removes_only_identical_chunks_despite_hash_collisions(
    spark, no_broadcast, hash_bits
):
    rng = random.Random(0)
    chunker = Chunker(hash_bits=hash_bits)
    parts = [PASSAGE[:20], PASSAGE[10:], ["", " "], ["same"] * 70, ["a\r", "b\r"]]
    rows = [
        (n, "\n".join(chain(*rng.choices([*parts, unique_lines(n, 4)], k=3))))
        for n in range(60)
    ]
    deduped_df = remove_repeated_chunks(make_documents_df(spark, rows), chunker)
    assert_rows(deduped_df, sequential_line_dedup(rows, chunker))


def test_chunk_boundaries_are_shift_invariant():
    interior_chunks = set(chunk_texts(PASSAGE)[3:-1])
    assert len(interior_chunks) > 10
    for shift in range(20):
        assert interior_chunks <= set(
            chunk_texts([*unique_lines(shift, shift), *PASSAGE, "the end"])
        )


def test_removes_short_duplicate_passages_and_keeps_surrounding_lines(spark):
    passages = [
        [generate_text((size, n), 60 // size + 25) for n in range(size)]
        for size in range(1, 6)
    ]
    rows, expected = [], []
    for n in range(60):
        before = unique_lines(n, n % 7)
        after = unique_lines(-n - 1, n % 3)
        passage = passages[n % 5]
        rows.append((n, "\n".join([*before, *passage, *after])))
        expected.append(rows[-1] if n < 5 else (n, "\n".join([*before, *after])))
    assert_rows(
        remove_repeated_chunks(make_documents_df(spark, rows)).select("doc_id", "text"),
        expected,
    )


@pytest.mark.parametrize("widths", [[1], range(6, 13), [2, 12, 45, 60]])
def test_removes_duplicate_passages_regardless_of_line_width(spark, widths):
    rng, rows, expected = random.Random(2), [], []
    for n in range(100):
        passage = []
        while len(" ".join(passage).split()) <= 50 + n % 10:
            passage.append(
                f"{n}{generate_text((n, len(passage), 'shared'), rng.choice(widths))}"
            )
        for doc_id in range(3 * n, 3 * n + 3):
            before = unique_lines(doc_id, doc_id % 7)
            after = unique_lines(-doc_id - 1, doc_id % 4)
            rows.append((doc_id, "\n".join([*before, *passage, *after])))
            expected.append(
                (doc_id, "\n".join([*before, *after])) if doc_id % 3 else rows[-1]
            )
    assert_rows(
        remove_repeated_chunks(make_documents_df(spark, rows)).select("doc_id", "text"),
        expected,
    )


def test_removes_single_duplicate_line_only_above_word_threshold(spark):
    lines = [generate_text("short", 50), generate_text("long", 51)]
    deduped_df = remove_repeated_chunks(
        make_documents_df(spark, list(enumerate(lines * 2)))
    )
    assert_rows(deduped_df.select("doc_id", "text"), enumerate([*lines, lines[0], ""]))


def test_keeps_at_least_one_occurrence_of_each_line(spark):
    rng = random.Random(1)
    lines = [generate_text(n, 1 + 7 * n) for n in range(10)]
    rows = [(n, "\n".join(rng.choices(lines, k=12))) for n in range(50)]
    deduped_rows = collect_rows(
        remove_repeated_chunks(make_documents_df(spark, rows)).select("text")
    )
    assert {line for (text,) in deduped_rows for line in text.splitlines()} == set(
        lines
    )


def test_chunk_line_counts_are_within_bounds():
    for lines in (PASSAGE, *([f"line {n}"] * 200 for n in range(6))):
        sizes = [chunk.count(b"\n") + 1 for chunk in chunk_texts(lines)]
        assert 2 <= min(sizes) <= max(sizes) <= 32
        assert sum(sizes) >= len(lines) - 1


def test_handles_edge_case_rows(spark):
    two_lines = "first line\nsecond line"
    single_line_rows = [row for row in odd_rows() if "\n" not in (row[1] or "").strip()]
    rows = [
        *single_line_rows,
        (None, two_lines),
        (1, two_lines),
        (1, two_lines),
        (2, f"{two_lines}\n"),
        *[(3, "x\ny")] * 2,
    ]
    expected = [(doc_id, text or "", 0) for doc_id, text in single_line_rows]
    expected += [
        (None, two_lines, 0),
        (1, "", 1),
        (1, "", 1),
        (2, "", 1),
        *[(3, "x\ny", 0)] * 2,
    ]
    assert_rows(
        remove_repeated_chunks(make_documents_df(spark, rows)).drop("removed_bytes"),
        expected,
    )
    assert collect_rows(remove_repeated_chunks(make_documents_df(spark, []))) == []
