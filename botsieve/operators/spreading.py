"""Skew-aware shuffles that keep partition size constant as the input grows.

Spark partially aggregates each input split before a shuffle. When keys are nearly unique, this
saves nothing and builds a hash table as large as the decoded split. Spark then sizes downstream
tasks by compressed bytes, a poor estimate of memory use. These helpers size tasks by row count.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.session import get_shuffle_partitions

ROWS_PER_TASK_SETTING = "spark.botsieve.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 500_000

# Count keys in a fixed number of hash buckets so that memory use is independent of input size.
_HASH_BUCKETS = 4096
_HOT_KEY_TASK_FRACTION = 0.01
# Above this task count, a key large enough to fill a task may go undetected in its hash bucket.
MEASURABLE_TASKS = _HASH_BUCKETS // 2


class KeyDistribution(NamedTuple):
    """The task count a DataFrame needs, and a predicate that matches all of its hot keys."""

    tasks: int
    crowded: Column


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count needed to use every core and respect ``spark.botsieve.rowsPerTask``."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / _rows_per_task(spark)),
    )


def shuffle_settings(df: DataFrame, num_tasks: int) -> dict[str, str]:
    """Return Spark settings that give the shuffles of ``df`` at least ``num_tasks`` partitions.

    AQE partition coalescing is allowed only up to one task per core. Beyond that, coalescing by
    compressed size could produce partitions whose sorts spill.
    """
    if num_tasks <= df.sparkSession.sparkContext.defaultParallelism:
        return {
            "spark.sql.shuffle.partitions": str(
                max(num_tasks, get_shuffle_partitions(df))
            )
        }
    return {
        "spark.sql.shuffle.partitions": str(num_tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }


def _rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))


def measure_key_distribution(
    df: DataFrame, *groupings: Sequence[str]
) -> list[KeyDistribution]:
    """Measure the key distribution of each grouping in a single scan.

    Keys that share a hash bucket with a hot key are also treated as hot.
    """
    buckets = [F.pmod(F.xxhash64(*keys), _HASH_BUCKETS) for keys in groupings]
    counts = (
        df.select(F.posexplode(F.array(*buckets)))
        .groupBy("pos", "col")
        .count()
        .collect()
    )
    distributions = []
    for grouping_index, bucket in enumerate(buckets):
        sizes = {
            bucket_id: size
            for position, bucket_id, size in counts
            if position == grouping_index
        }
        total = sum(sizes.values())
        threshold = 2 * total / _HASH_BUCKETS + _HOT_KEY_TASK_FRACTION * _rows_per_task(
            df.sparkSession
        )
        hot_buckets = [
            bucket_id for bucket_id, size in sizes.items() if size > threshold
        ]
        is_hot_key = bucket.isin(hot_buckets) if hot_buckets else F.lit(False)
        distributions.append(
            KeyDistribution(estimate_task_count(df.sparkSession, total), is_hot_key)
        )
    return distributions


def repartition_skew_aware(
    df: DataFrame, keys: Sequence[str], distribution: KeyDistribution | None = None
) -> DataFrame:
    """Repartition by key, adding ``copies``, the number of input rows that each row represents.

    Duplicates are pre-aggregated for hot keys only, so a burst of identical rows shuffles as one
    row and the other keys need no hash table. If ``distribution`` is omitted, ``df`` is scanned
    first to measure it, so it should be materialized or cheap to compute.
    """
    num_tasks, is_hot_key = distribution or measure_key_distribution(df, keys)[0]
    regular_rows = df.filter(~is_hot_key).withColumn("copies", F.lit(1).cast("bigint"))
    hot_rows = (
        df.filter(is_hot_key).groupBy(*df.columns).agg(F.count("*").alias("copies"))
    )
    return regular_rows.unionByName(hot_rows).repartition(num_tasks, *keys)
