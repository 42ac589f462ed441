"""Similarity search for unflagged IPs that visit nearly the same ad categories as a detected bot.

Candidates come from MinHash LSH (Broder, "On the Resemblance and Containment of Documents",
1997) and are then verified exactly, so false negatives are possible but false positives are not.
Identical category sets are deduplicated before the search.

Popular categories make unrelated profiles collide, so the candidate count grows with bots times
IPs. Candidates are therefore verified in the task that generates them, and only matches are
shuffled or stored.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.operators.counting import countable_events
from botsieve.operators.detection import find_offenders
from botsieve.operators.joins import lookup_join, tiled_join
from botsieve.operators.spreading import estimate_task_count
from botsieve.rules import WINDOWED, Rule
from botsieve.session import materialize

_GROWTH_PER_PASS = 64
_SKETCH = ["word0", "word1", "word2", "word3"]
_DESCRIPTION = ["ip", "profile", *_SKETCH]


def bot_lookalikes(
    events: DataFrame,
    min_similarity: float = 0.7,
    min_categories: int = 5,
    recall: float = 0.99,
    rule: Rule = WINDOWED,
    band_length: int = 5,
) -> DataFrame:
    """Find non-offenders whose category set is similar to an offender's.

    ``min_similarity`` is the Jaccard similarity required for a match.
    ``recall`` is the probability of finding an IP whose only match is exactly at that threshold.
    ``band_length`` is the number of hashes that must agree for a candidate. Each extra hash makes
    unrelated candidates about five times rarer and requires about 50% more bands.
    """
    num_bands = bands_needed(band_length, min_similarity, recall)
    ip_profiles = materialize(_category_profiles(events, min_categories, rule))
    profiles = materialize(
        ip_profiles.groupBy("offender", "profile").agg(F.min("ip").alias("ip"))
    )
    matches = _search(
        materialize(_with_lsh_buckets(profiles, band_length, num_bands)), min_similarity
    )
    matches = materialize(
        matches.join(profiles, "ip").select("profile", "similarity", "bot_ip")
    )
    lookalikes = lookup_join(
        ip_profiles.filter("NOT offender"), matches, ["profile"], "inner"
    )
    category_count = F.size("profile").cast("bigint")
    return lookalikes.select(
        "ip", category_count.alias("categories"), "bot_ip", "similarity"
    )


def _search(profiles: DataFrame, min_similarity: float) -> DataFrame:
    """Return ``(ip, similarity, bot_ip)`` for profiles that match a bot in their LSH buckets.

    One match is enough, so each profile is compared with a few bots per bucket and then with
    progressively larger batches, until it matches or no bots remain. This avoids an all-pairs
    comparison against a large botnet.
    """
    non_offenders = profiles.filter("NOT offender")
    bots = _members(profiles.filter("offender"), prefix="bot_")
    bucket_aggs = [F.min("bot_ip").alias("first"), F.count("*").alias("size")]
    buckets = materialize(bots.groupBy("bucket").agg(*bucket_aggs))
    hash_slot = F.pmod(F.xxhash64("bucket", "bot_ip"), F.col("size"))
    bots = materialize(
        lookup_join(bots, buckets, ["bucket"], "inner")
        .withColumns({"turn": hash_slot, "first": F.col("bot_ip") == F.col("first")})
        .drop("size")
    )
    next_slot = _GROWTH_PER_PASS
    max_bucket_size = buckets.agg(F.max("size")).collect()[0][0] or 0
    bot_batch = bots.filter(F.col("first") | (F.col("turn") < next_slot))
    matches = materialize(
        _best_matches(_members(non_offenders), bot_batch, min_similarity)
    )

    while next_slot < max_bucket_size:
        end_slot = next_slot * _GROWTH_PER_PASS
        remaining_buckets = buckets.filter(F.col("size") > next_slot).select("bucket")
        bot_batch = bots.filter(F.col("turn").between(next_slot, end_slot - 1))
        unmatched = _members(non_offenders.join(matches, "ip", "left_anti"))
        pending = materialize(
            lookup_join(unmatched, remaining_buckets, ["bucket"], "left_semi")
        )
        new_matches = _best_matches(pending, bot_batch, min_similarity)
        matches = materialize(matches.unionByName(new_matches))
        next_slot = end_slot
    return matches


def bands_needed(band_length: int, min_similarity: float, recall: float) -> int:
    """Return the number of LSH bands needed to reach ``recall`` at exactly ``min_similarity``."""
    if not (band_length > 0 and 0 < min_similarity <= 1 and 0 < recall < 1):
        raise ValueError(
            "need band_length > 0, least_similarity in (0, 1] and recall in (0, 1)"
        )
    band_miss_prob = 1 - min_similarity**band_length
    return math.ceil(math.log(1 - recall, band_miss_prob)) if band_miss_prob else 1


def _category_profiles(events: DataFrame, min_categories: int, rule: Rule) -> DataFrame:
    """Return ``(ip, profile, offender)``. The number of ad categories bounds the profile size."""
    return (
        countable_events(events)
        .select("ip", "category_id")
        .distinct()
        .groupBy("ip")
        .agg(F.sort_array(F.collect_list("category_id")).alias("profile"))
        .filter(F.size("profile") >= min_categories)
        .join(find_offenders(events, rule), "ip", "left")
        .select("ip", "profile", F.col("requests").isNotNull().alias("offender"))
    )


def _with_lsh_buckets(
    profiles: DataFrame, band_length: int, num_bands: int
) -> DataFrame:
    """Add each profile's sketch and LSH ``buckets`` (one per band) without shuffling the hashes."""
    minhashes = [
        F.min(F.xxhash64("band", F.lit(seed), "category"))
        for seed in range(band_length)
    ]
    partitioned = profiles.repartition(
        estimate_task_count(profiles.sparkSession, profiles.count() * num_bands), "ip"
    )
    buckets = (
        partitioned.select(
            "*", F.explode(F.sequence(F.lit(1), F.lit(num_bands))).alias("band")
        )
        .select("ip", "band", F.explode("profile").alias("category"))
        .groupBy("ip", "band")
        .agg(F.xxhash64(*minhashes).alias("bucket"))
        .groupBy("ip")
        .agg(F.collect_list("bucket").alias("buckets"))
    )
    sketch = {name: _sketch_word(index) for index, name in enumerate(_SKETCH)}
    return partitioned.withColumns(sketch).join(buckets.hint("merge"), "ip")


def _sketch_word(index: int) -> Column:
    """Build one 64-bit word of a profile's sketch.

    Each category flips one bit, so the Hamming distance between two sketches never exceeds the
    size of the symmetric difference of their profiles.
    """
    ids = f"filter(profile, category -> pmod(xxhash64(category), {len(_SKETCH)}) = {index})"
    return F.expr(
        f"aggregate({ids}, 0L, (bits, category) -> bits ^ shiftleft(1L, hash(category)))"
    )


def _members(profiles: DataFrame, prefix: str = "") -> DataFrame:
    """Explode to one row per profile and ``bucket``, with the columns needed for comparison."""
    profile_cols = [F.col(name).alias(prefix + name) for name in _DESCRIPTION]
    return profiles.select(F.explode("buckets").alias("bucket"), *profile_cols)


def _best_matches(
    non_offenders: DataFrame, bots: DataFrame, min_similarity: float
) -> DataFrame:
    """Return each non-offender's most similar bot in its buckets, preferring bots marked ``first``.

    A pre-filter on sketches and set sizes prunes most pairs before their categories are compared,
    and never drops a true match.
    """
    size = F.size("profile")
    bot_size = F.size("bot_profile")
    hamming_distance = F.expr(
        " + ".join(f"bit_count({word} ^ bot_{word})" for word in _SKETCH)
    )
    max_distance = F.ceil(
        (size + bot_size) * ((1 - min_similarity) / (1 + min_similarity))
    )
    intersection_size = F.size(F.array_intersect("profile", "bot_profile"))
    return (
        tiled_join(non_offenders, bots.drop("turn"), ["bucket"])
        .filter(F.greatest(hamming_distance, F.abs(size - bot_size)) <= max_distance)
        .withColumn(
            "similarity", intersection_size / (size + bot_size - intersection_size)
        )
        .filter(F.col("similarity") >= min_similarity)
        .groupBy("ip")
        .agg(F.max(F.struct("first", "similarity", "bot_ip")).alias("best"))
        .select("ip", "best.similarity", "best.bot_ip")
    )
