"""Compute the exact token count of every prefix of a text using dynamic programming.

Truncating a text can change its last tokens, so prefix token counts cannot be derived from the
offsets of a single encoding. However, a token sequence is a valid byte-pair encoding (BPE) if and
only if every adjacent pair re-encodes to the same two tokens. The last token of a prefix is
therefore the unique token that is a suffix of it and is compatible with the last token of the
remaining prefix, and the count is one more than that of the remaining prefix. See Berglund and
van der Merwe, "Formalizing BPE Tokenization", 2023.
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from botsieve.llm.batches import (
    Batches,
    WorkerResource,
    to_binary_array,
    select_id_and_text,
    map_batches,
    lengths_to_offsets,
    split_batches,
)
from botsieve.llm.word_memo import BYTES_PER_CALL, WordCache, no_tokens_split

_SPACE_SIGN = "\u2581"
# A private-use character. It is out of vocabulary, so it never merges with adjacent tokens.
_BARRIER = "\U0010fffd"
_CACHE_SIZE = 2**18

_TOKEN_COUNTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_bytes": pa.int64(), "prefix_tokens": pa.list_(pa.int32())}
)


def prefix_token_counts(documents: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id, n_bytes, prefix_tokens`` for every row, including null and duplicate ids.

    ``prefix_tokens[i]`` is the token count of the first ``i`` code points encoded on their own,
    excluding BOS and EOS tokens. A null or empty text yields ``[0]``. The model must be a
    SentencePiece BPE model with byte fallback and no character or whitespace normalisation.
    """
    counter_resource = WorkerResource(
        partial(PrefixCounter, Path(model_path).read_bytes())
    )

    def count_tokens(batches: Batches) -> Iterator[list]:
        for batch in split_batches(batches, BYTES_PER_CALL):
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            yield [
                batch["doc_id"],
                n_bytes,
                counter_resource.get().count(batch["text"]),
            ]

    return map_batches(
        select_id_and_text(documents), count_tokens, _TOKEN_COUNTS_SCHEMA
    )


def total_tokens(prefix_tokens_col: str = "prefix_tokens") -> Column:
    """Return the token count of the full text."""
    return F.element_at(prefix_tokens_col, -1).cast("long")


def tokens_of_prefix(
    n_chars: Column | int, prefix_tokens_col: str = "prefix_tokens"
) -> Column:
    """Return the token count of the text truncated to at most ``n_chars`` code points."""
    return F.get(
        prefix_tokens_col, F.least(F.lit(n_chars), F.size(prefix_tokens_col) - 1)
    ).cast("long")


def longest_prefix(
    max_tokens: Column | int, prefix_tokens_col: str = "prefix_tokens"
) -> Column:
    """Return the length in code points of the longest prefix with at most ``max_tokens`` tokens.

    The result is null if ``max_tokens`` is negative. Appending a character can lower the token
    count, so the search cannot stop at the first prefix that exceeds the limit.
    """
    n_prefixes = F.size(prefix_tokens_col).cast("long")
    within_limit = F.transform(
        prefix_tokens_col, lambda n_tokens: n_tokens <= max_tokens
    )
    position_from_end = F.nullif(
        F.array_position(F.reverse(within_limit), True), F.lit(0)
    )
    return n_prefixes - F.when(
        total_tokens(prefix_tokens_col) <= max_tokens, 1
    ).otherwise(position_from_end)


class PrefixCounter:
    """Computes prefix token counts as a cumulative sum of increments cached per distinct word."""

    def __init__(self, model: bytes):
        self._memo = WordCache(_WordTables(model).increments, np.int16)

    def count(self, texts: pa.Array) -> pa.ListArray:
        # The model prepends a space to each text. Its slot is reused for the empty prefix.
        padded_texts = pc.binary_replace_slice(
            pc.replace_substring(texts, _SPACE_SIGN, " "), 0, 0, " "
        )
        increments, offsets = self._memo.expand(padded_texts)
        counts = np.empty(len(increments), np.int32)
        for start, stop in zip(offsets[:-1], offsets[1:], strict=True):
            np.cumsum(increments[start:stop], dtype=np.int32, out=counts[start:stop])
        counts[offsets[:-1]] = 0
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), counts)


class _WordTables:
    """Builds per-word dynamic programming tables, encoding only single tokens and token pairs."""

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        probe_text = f"  A\ufb01\u00a0\t{_BARRIER}  "
        if self._model.normalize(probe_text) != f" {probe_text}".replace(
            " ", _SPACE_SIGN
        ):
            raise ValueError(
                "the model must add a leading space and normalise nothing else"
            )
        if self._model.unk_id() in self._model.encode(probe_text):
            raise ValueError("the model must fall back to bytes for unknown characters")
        self._barrier_ids = len(self._model.encode(_BARRIER))
        pieces = self._model.id_to_piece(list(range(self._model.vocab_size())))
        pieces = [piece.replace(_SPACE_SIGN, " ") for piece in pieces]
        self._tokens = {
            piece
            for token_id, piece in enumerate(pieces)
            if self._encode(piece) == [token_id]
        }
        if not no_tokens_split(list(self._tokens)):
            raise ValueError(
                "the model must have no token that runs past the end of a word"
            )
        self._openings = {
            token[:n] for token in self._tokens for n in range(len(token) + 1)
        }
        self._ids = lru_cache(_CACHE_SIZE)(self._encode)
        self._fits = lru_cache(_CACHE_SIZE)(self._stay_apart)
        self._endings = lru_cache(_CACHE_SIZE)(self._find_endings)

    def increments(self, words: list[str]) -> pa.Array:
        """Return the per-character token count deltas of each word, as 16-bit integers.

        Each table row holds a prefix's longest suffix that can start a token, its last token and
        its token count. Rows for the prefix shared with the previous word are reused.
        """
        is_compatible = self._fits
        find_suffix_tokens = self._endings
        table = [("", "", 0)]
        deltas = []
        prev_word = ""
        all_deltas = []
        for word in words:
            common_length = min(len(word), len(prev_word))
            while word[:common_length] != prev_word[:common_length]:
                common_length -= 1
            del table[common_length + 1 :], deltas[common_length:]
            for character in word[common_length:]:
                suffix, _, prev_count = table[-1]
                suffix, candidates = find_suffix_tokens(suffix + character)
                for token, n_ids in candidates:
                    _, prev_token, count = table[-len(token)]
                    if is_compatible(prev_token, token):
                        break
                else:
                    raise ValueError("the model is not a byte-pair encoding")
                table.append((suffix, token, count + n_ids))
                deltas.append(count + n_ids - prev_count)
            all_deltas += deltas
            prev_word = word
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        return to_binary_array(np.array(all_deltas, np.int16), offsets)

    def _stay_apart(self, left: str, right: str) -> bool:
        return self._encode(left + right) == self._ids(left) + self._ids(right)

    def _encode(self, text: str) -> list[int]:
        """Return the token ids of ``text`` without the leading space the model normally adds."""
        return self._model.encode(_BARRIER + text)[self._barrier_ids :]

    def _find_endings(self, text: str) -> tuple[str, list[tuple[str, int]]]:
        """Return the longest suffix of ``text`` that can start a token, and all suffix tokens.

        Each token is paired with its number of ids. An out-of-vocabulary character is treated as
        a token with one id per byte.
        """
        suffixes = [text[start:] for start in range(len(text) + 1)]
        tokens = [
            suffix for suffix in suffixes if suffix in self._tokens or len(suffix) == 1
        ]
        partial_token = next(suffix for suffix in suffixes if suffix in self._openings)
        return partial_token, [(token, len(self._ids(token))) for token in tokens]
