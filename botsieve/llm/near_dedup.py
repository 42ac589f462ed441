"""Group near-duplicate documents using SimHash fingerprints of their word shingles.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms", STOC 2002.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from botsieve.llm.batches import map_texts
from botsieve.llm.pigeonring import hamming_components
from botsieve.llm.survivors import row_key
from botsieve.llm.words import to_bits, from_bits
from botsieve.operators.joins import lookup_join
from botsieve.sources.folders import ScratchSpace, store

_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def simhash(text: str, shingle_words: int = 3) -> int:
    """Compute a fingerprint from the bits set in more than half of the shingles' XXH64 hashes.

    Lowercasing and whitespace splitting are ASCII-only. A text with fewer than ``shingle_words``
    words is treated as a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.encode().lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        votes += to_bits(hashes[start : start + _SHINGLES_PER_BATCH]).sum(
            axis=0, dtype=np.uint16
        )
    return int(from_bits(2 * votes > len(hashes))[0])


def near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = 1024,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id, row_key`` for every input row.

    Fingerprints (signed integers) are connected if their Hamming distance is at most
    ``max_distance``, and ``component_id`` is the smallest id in the connected component.
    Fingerprints are deduplicated first, so exact duplicates add no search cost. Null and empty
    texts are duplicates of each other, as are repeated rows. ``component_id`` is null only if every
    id in the component is null.
    """

    def compute_fingerprints(texts: list[str]) -> np.ndarray:
        return np.array(
            [simhash(text, shingle_words) for text in texts], np.uint64
        ).view(np.int64)

    fingerprint = map_texts(docs_df, compute_fingerprints, pa.int64()).alias(
        "fingerprint"
    )
    hashed_df = store(
        docs_df.select(row_key().alias("row_key"), fingerprint), "fingerprints"
    )
    hashed_df = hashed_df.withColumn("doc_id", F.col("row_key.id"))
    with ScratchSpace(docs_df.sparkSession) as scratch:
        groups = hashed_df.groupBy("fingerprint")
        distinct_df = scratch.keep(
            groups.agg(F.min("doc_id").alias("id"), F.count("*").alias("n"))
        )
        roots_df = hamming_components(distinct_df, max_distance, bucket_limit)
        dupes_df = scratch.keep(
            distinct_df.join(
                roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
            )
            .filter("n > 1 OR root IS NOT NULL")
            .select(
                "fingerprint", "id", F.coalesce("root", "fingerprint").alias("root")
            )
        )
        min_ids_df = scratch.keep(
            dupes_df.groupBy("root").agg(F.min("id").alias("component_id"))
        )
        mapping_df = lookup_join(dupes_df, min_ids_df, ["root"]).select(
            "fingerprint", "component_id"
        )
        components_df = store(mapping_df, "components")
    return lookup_join(hashed_df, components_df, ["fingerprint"]).select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        "row_key",
    )
