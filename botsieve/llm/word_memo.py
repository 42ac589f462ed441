"""Cache tokenization results per word to avoid re-tokenizing repeated words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from botsieve.llm.batches import to_binary_array, flat_bytes

# Every call scans the whole cache, so batch up to this much text to amortise the cost.
BYTES_PER_CALL = 5 * 2**20

_CACHE_BYTES = 28 * 2**20
_WORDS_PER_CALL = 4096

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = sorted(
    {chr(c).encode()[-2] for c in range(0x80, 0x3001) if chr(c).isspace()}
)


def split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly into words, returning the words and each text's offsets into them.

    A word ends before a space or line feed that follows a visible character, and before a full
    stop or comma that follows an ASCII letter.
    """
    data, offsets = flat_bytes(texts)
    prev_bytes, curr_bytes = data[:-1], data[1:]
    after_visible = prev_bytes > ord(" ")
    non_ascii_indices = np.flatnonzero(prev_bytes >= 0x80)
    after_visible[
        non_ascii_indices[np.isin(data[non_ascii_indices - 1], _UNICODE_SPACE_BYTES)]
    ] = False
    after_letter = (prev_bytes | 0x20) - ord("a") < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = after_visible & (
        (curr_bytes == ord(" ")) | (curr_bytes == ord("\n"))
    )
    is_boundary[1:-1] |= after_letter & (
        (curr_bytes == ord(".")) | (curr_bytes == ord(","))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def no_tokens_split(tokens: list[str]) -> bool:
    """Return whether :func:`split_into_words` leaves every token intact."""
    words, _ = split_into_words(pa.array(tokens, pa.string()))
    return len(words) == len(tokens)


class WordCache:
    """Caches, as bytes, the ``dtype`` array that ``compute_fn`` returns for each word.

    Cache misses are passed to ``compute_fn`` in sorted order. A full cache evicts its newer half,
    since frequent words tend to appear early. Cache contents affect performance, never results.
    """

    def __init__(
        self,
        compute_fn: Callable[[list[str]], pa.Array],
        dtype: type,
        max_bytes: int = _CACHE_BYTES,
    ):
        self._compute = compute_fn
        self._dtype = np.dtype(dtype)
        self._limit = max_bytes
        self._words = self._values = pa.array([], pa.binary())

    def expand(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated arrays of all words and each text's offsets into the result."""
        words, word_offsets = split_into_words(texts)
        encoded = words.dictionary_encode()
        cache_indices = self._places(encoded.dictionary)
        data, offsets = flat_bytes(
            self._values.take(cache_indices).take(encoded.indices)
        )
        while (
            len(self._words) and self._words.nbytes + self._values.nbytes > self._limit
        ):
            older_half = slice(len(self._words) // 2)
            self._words, self._values = (
                self._words[older_half],
                self._values[older_half],
            )
        return data.view(self._dtype), offsets[word_offsets] // self._dtype.itemsize

    def _places(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, computing and inserting any missing entries."""
        matches = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        miss_indices = np.flatnonzero(cache_indices < 0)
        miss_indices = miss_indices[
            pc.sort_indices(distinct_words.take(miss_indices)).to_numpy()
        ]
        cache_indices[miss_indices] = len(self._words) + np.arange(len(miss_indices))
        new_words = distinct_words.take(miss_indices)
        new_values = [
            self._compute(
                new_words[start : start + _WORDS_PER_CALL].cast(pa.string()).to_pylist()
            )
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._values = pa.concat_arrays([self._values, *new_values])
        return cache_indices
