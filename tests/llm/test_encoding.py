import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from botsieve.llm.batches import select_id_and_text, text_slices
from botsieve.llm.encoding import DocumentEncoder, tokenizer_file
from botsieve.llm.queries import PACKING_TOKENIZER, STORAGE_TOKENIZER
from botsieve.llm.word_memo import WordCache
from tests.llm.corpus import generate_edge_case_texts, generate_text
from tests.traffic import assert_rows


def assert_matches_reference_tokenizer(tokenizer_json, texts):
    encoder = DocumentEncoder(tokenizer_json, 1)
    reference = Tokenizer.from_str(tokenizer_json)
    for batch in (texts, texts[::-1], [""]):
        ids, offsets = encoder.encode(pa.array(batch))
        expected = [
            [*reference.encode(text, add_special_tokens=False).ids, 1] for text in batch
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected
    return encoder


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, STORAGE_TOKENIZER])
def test_per_word_encoding_matches_full_text_encoding(name):
    spaces = [chr(code) for code in range(0x3001) if chr(code).isspace()]
    texts = [
        *generate_edge_case_texts(4000),
        *(f"a{space}  b{space}\n\nc{space} " for space in spaces),
    ]
    assert assert_matches_reference_tokenizer(
        Path(tokenizer_file(name)).read_text(), texts
    ).wordwise


@pytest.mark.parametrize("change", [{"add_prefix_space": True}, {"use_regex": False}])
def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(change):
    tokenizer_config = json.loads(Path(tokenizer_file(PACKING_TOKENIZER)).read_text())
    tokenizer_config["pre_tokenizer"] |= change
    assert not assert_matches_reference_tokenizer(
        json.dumps(tokenizer_config), generate_edge_case_texts(200)
    ).wordwise


@pytest.mark.parametrize(
    ("limit", "asked_again"), [(10**6, False), (300, True), (0, True)]
)
def test_cache_eviction_does_not_change_results(limit, asked_again):
    cache_misses = []

    def to_uppercase(words):
        cache_misses.extend(words)
        return pa.array([word.upper() for word in words], pa.binary())

    cache = WordCache(to_uppercase, np.uint8, limit)
    for seed in range(5):
        texts = [generate_text(seed, 200), "", generate_text(seed + 1, 3)]
        data, offsets = cache.expand(pa.array(texts))
        parts = np.split(data, offsets[1:-1])
        assert [part.tobytes().decode() for part in parts] == [
            text.upper() for text in texts
        ]
    assert (len(cache_misses) > len(set(cache_misses))) == asked_again


def test_slices_limit_size_without_splitting_texts():
    texts = pa.array(["aaaa", "bbbb", "c" * 50, "", "dd"])
    assert list(text_slices(texts, 8)) == [slice(0, 2), slice(2, 3), slice(3, 5)]


def test_invalid_utf8_becomes_replacement_character(spark):
    malformed_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert_rows(select_id_and_text(malformed_df), [(1, "a�b")])


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(RuntimeError, match="TOKENIZER_DIR"):
        tokenizer_file("any.json")
