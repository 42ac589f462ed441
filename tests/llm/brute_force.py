"""Brute-force reference implementations of the operators, using Python lists."""

import re
import struct
import zlib
from collections.abc import Iterable
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from botsieve.llm.encoding import tokenizer_file


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def simhash(text: str | None, shingle_words: int = 3) -> int:
    words = re.findall("[^\x20\x09-\x0d]+", lower_ascii(text))
    starts = range(max(1, len(words) - shingle_words + 1)) if words else []
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + shingle_words]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def hamming_groups(
    fingerprints: Iterable[int], max_distance: int
) -> dict[int, set[int]]:
    """Map each fingerprint to its connected component using all-pairs Hamming distances."""
    groups = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for a, b in combinations(list(groups), 2):
        if ((a ^ b) % 2**64).bit_count() <= max_distance and groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def near_duplicates(rows: list[tuple], shingle_words=3, max_distance=2) -> list[tuple]:
    """Return ``(doc_id, unsigned fingerprint, component_id)`` for each row."""
    doc_fingerprints = [(doc_id, simhash(text, shingle_words)) for doc_id, text in rows]
    groups = hamming_groups(
        (fingerprint for _, fingerprint in doc_fingerprints), max_distance
    )

    def get_min_doc_id(group: set[int]) -> int | None:
        return min(
            (i for i, fp in doc_fingerprints if fp in group and i is not None),
            default=None,
        )

    return [
        (doc_id, fingerprint, get_min_doc_id(groups[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    ]


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def token_ids(text: str | None, name: str) -> list[int]:
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 1]


def as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def checksum(ids: list[int]) -> int:
    return zlib.crc32(as_bytes(ids))


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1
