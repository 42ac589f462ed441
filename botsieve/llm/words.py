"""Vectorised word hashing for batches of texts, ignoring case and punctuation."""

import sys
import unicodedata
from functools import cache

import numpy as np

from botsieve.llm.batches import lengths_to_offsets

# Any odd number has an inverse modulo 2**64. This one comes from the golden ratio.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_TABULATED_POWERS = 2**19

# Higher Unicode planes hold ideographs and private-use characters, which have no case.
_CASED_CODE_POINTS = 0x20000


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def to_bits(hashes: np.ndarray) -> np.ndarray:
    """Unpack each hash into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        hashes.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def from_bits(bits: np.ndarray) -> np.ndarray:
    """Pack rows of bits into 64-bit hashes. The inverse of :func:`to_bits`."""
    return np.packbits(bits, bitorder="little").view("<u8")


class Words:
    """The words (runs of letters, marks and digits) in ``texts``, indexed across the whole batch.

    Text ``t`` has the word indices ``first[t]:first[t + 1]``, and ``rows`` maps each word to the
    index of its text.
    """

    def __init__(self, texts: list[str]):
        texts = [text.replace("ß", "ss") for text in texts]
        code_points = np.frombuffer(f" {' '.join(texts)} ".encode("utf-32-le"), "<u4")
        self._codes = _case_fold_table().take(code_points)
        is_word_char = self._codes != ord(" ")
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        self._starts = boundaries[::2]
        self.lengths = boundaries[1::2] - boundaries[::2]
        text_starts = 1 + lengths_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        self.first = np.searchsorted(self._starts, text_starts)
        self.rows = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self._sums = np.cumsum(self._codes * _powers(_BASE, len(code_points)))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self._hashes(self._starts, self.lengths)

    def stem_hashes(self, word_indices: np.ndarray, n_chars: int) -> np.ndarray:
        """Hash the first ``n_chars`` characters of the given words, which must not be shorter."""
        return self._hashes(self._starts[word_indices], n_chars)

    def spelled(self, start: int, stop: int) -> list[str]:
        """Return the words at indices ``start:stop`` as lowercase strings."""
        code_points = self._codes[
            self._starts[start] : self._starts[stop - 1] + self.lengths[stop - 1]
        ]
        return code_points.tobytes().decode("utf-32-le").split()

    def _hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Compute polynomial substring hashes from prefix sums, normalised to position zero."""
        polynomials = self._sums[starts + lengths - 1] - self._sums[starts - 1]
        return mix64(polynomials * _powers(_INVERSE, len(self._codes))[starts])


def least_shingle_hashes(texts: list[str], shingle_words: int = 5) -> np.ndarray:
    """Return each text's MinHash. A shingle of up to ``shingle_words`` words starts at each word."""
    words = Words(texts)
    hashes = words.hashes()
    shingles = hashes.copy()
    for shift in range(1, shingle_words):
        in_same_text = words.rows[shift:] == words.rows[:-shift]
        shingles[:-shift] = shingles[:-shift] * _BASE + hashes[shift:] * in_same_text
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, words.rows, mix64(shingles).view(np.int64))
    return min_hashes


@cache
def _case_fold_table() -> np.ndarray:
    """Build a lookup table that case-folds code points and maps non-word characters to a space."""

    def fold_case(character: str) -> int:
        if unicodedata.category(character)[0] not in "LMN":
            return ord(" ")
        folded = character.casefold()
        return ord(folded if len(folded) == 1 else character.lower()[0])

    table = np.arange(sys.maxunicode + 1, dtype="<u4")
    table[:_CASED_CODE_POINTS] = [
        fold_case(chr(code)) for code in range(_CASED_CODE_POINTS)
    ]
    return table


def _powers(base: int, count: int) -> np.ndarray:
    if count <= _TABULATED_POWERS:
        return _power_table(base)[:count]
    return np.cumprod(np.full(count, base, np.uint64))


@cache
def _power_table(base: int) -> np.ndarray:
    return np.cumprod(np.full(_TABULATED_POWERS, base, np.uint64))
