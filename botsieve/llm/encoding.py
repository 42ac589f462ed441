"""Encode text as token IDs using the ``tokenizers`` library."""

import json
import os
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from botsieve.llm.batches import WorkerResource, to_binary_array, lengths_to_offsets
from botsieve.llm.word_memo import WordCache, no_tokens_split

# Tokenizer steps whose output for a word does not depend on the surrounding text.
_WORDWISE_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)
# Context-independent steps that also split tokens at every word boundary.
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


class DocumentEncoder:
    """Encodes full texts without special tokens and appends ``end_id`` to each.

    If tokens cannot cross word boundaries, each distinct word is encoded once and cached.
    Otherwise, texts are passed directly to the tokenizer. Both paths produce the same IDs.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        max_token_id = max(end_id, max(self._tokenizer.get_vocab().values()))
        self.dtype = np.uint16 if max_token_id < 2**16 else np.uint32
        self.wordwise = _is_wordwise(json.loads(tokenizer_json))
        self._memo = WordCache(
            partial(_encode_words, self._tokenizer, self.dtype), self.dtype
        )

    @classmethod
    def per_worker(cls, path: str, end_id: int) -> WorkerResource["DocumentEncoder"]:
        """Return a resource that builds one encoder per worker.

        The tokenizer definition is serialised with the tasks, so executors do not need the file.
        """
        return WorkerResource(
            partial(cls, Path(path).read_text(encoding="utf-8"), end_id)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and each text's offsets into them."""
        if self.wordwise:
            ids, offsets = self._memo.expand(texts)
        else:
            ids, offsets = _encode(self._tokenizer, self.dtype, texts.to_pylist())
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )


def _encode(
    tokenizer: Tokenizer, dtype: type, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        encoded.ids
        for encoded in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64, len(ids)))
    return np.fromiter(chain.from_iterable(ids), dtype, offsets[-1]), offsets


def _encode_words(tokenizer: Tokenizer, dtype: type, words: list[str]) -> pa.Array:
    return to_binary_array(*_encode(tokenizer, dtype, words))


def _is_wordwise(config: dict) -> bool:
    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    pre_tokenizers = _steps(config["pre_tokenizer"])
    steps = _steps(config["normalizer"]) + pre_tokenizers
    added_tokens = config["added_tokens"]
    context_flags = ("lstrip", "rstrip", "single_word", "normalized")
    return (
        all(matches_any(step, _WORDWISE_STEPS + _SPLITTING_STEPS) for step in steps)
        and any(matches_any(step, _SPLITTING_STEPS) for step in pre_tokenizers[:1])
        and not config["model"].get("dropout")
        and not any(token[flag] for token in added_tokens for flag in context_flags)
        and no_tokens_split([token["content"] for token in added_tokens])
    )


def _steps(stage: dict | None) -> list[dict]:
    if stage is None:
        return []
    return stage.get("normalizers") or stage.get("pretokenizers") or [stage]
