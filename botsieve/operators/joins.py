"""Skew-aware joins that keep partitions balanced when a join key is hot."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from botsieve.operators.spreading import estimate_task_count
from botsieve.session import materialize, get_shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.botsieve.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 2**20

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_SALTED_KEYS = 1000
_SALTED_SHARE_OF_TASK = 0.1
# Salt buckets hash to arbitrary tasks, so each must be small to keep the tasks balanced.
_SALTS_PER_TASK = 25
# Count keys in this many hash buckets to limit the memory used for hot key detection.
_KEY_CELLS = 2**18
_UNHASHABLE = re.compile("map<|variant")

_ROWS_PER_TILE_SIDE = 1000


def lookup_join(
    rows: DataFrame, entries: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join large, possibly skewed ``rows`` to a lookup table with few ``entries`` per key.

    ``entries`` is measured first, so it should be materialized or cheap to compute. If it fits the
    broadcast limit, ``rows`` is not shuffled. Otherwise the hot keys are salted.
    ``how`` may be ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    if fits_broadcast(entries):
        return rows.join(F.broadcast(entries), list(keys), how)
    return _salted_join(rows, entries, keys, how)


def sparse_lookup_join(
    rows: DataFrame, entries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left :func:`lookup_join` where ``entries`` covers only some values of the first key.

    Those distinct values can often be broadcast even when the full table cannot, which lets rows
    with other values skip the shuffle. This adds a scan, so both sides should be materialized.
    """
    if fits_broadcast(entries):
        return lookup_join(rows, entries, keys)
    lookup_keys = materialize(entries.select(keys[0]).distinct())
    if not fits_broadcast(lookup_keys):
        return lookup_join(rows, entries, keys)
    candidates = rows.join(F.broadcast(lookup_keys), keys[0], "left_semi")
    unmatched = rows.join(F.broadcast(lookup_keys), keys[0], "left_anti")
    return lookup_join(candidates, entries, keys).unionByName(
        unmatched, allowMissingColumns=True
    )


def broadcast_if_small(entries: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``entries`` fits. Use when the other join side has no hot key."""
    return F.broadcast(entries) if fits_broadcast(entries) else entries


def fits_broadcast(entries: DataFrame) -> bool:
    """Check whether the measured in-memory size is within ``spark.botsieve.broadcastBytes``.

    Measurement is skipped for files or cached data within Spark's auto-broadcast threshold.
    """
    spark = entries.sparkSession
    if _plan_size_bytes(entries) <= spark._jconf.autoBroadcastJoinThreshold():
        return True
    limit = int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_BYTES)))
    row_bytes = sum(
        _estimate_value_bytes(F.col(field.name), field.dataType)
        for field in entries.schema
    )
    return (entries.agg(F.sum(row_bytes)).collect()[0][0] or 0) <= limit


def is_auto_broadcast(entries: DataFrame) -> bool:
    """Check whether Spark's own size estimate is within the auto-broadcast join threshold."""
    size = (
        entries.select("*")._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return int(str(size)) <= entries.sparkSession._jconf.autoBroadcastJoinThreshold()


def _plan_size_bytes(entries: DataFrame) -> float:
    """Return the planner's size estimate for a plan over a single stored or cached table.

    Estimates for other plans are unreliable, so those return infinity.
    """
    plan = entries.select("*")._jdf.queryExecution().optimizedPlan()
    sources = plan.collectLeaves()
    if sources.size() == 1 and sources.head().nodeName() in (
        "LogicalRelation",
        "InMemoryRelation",
    ):
        return int(str(plan.stats().sizeInBytes()))
    return math.inf


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Conservatively estimate a value's size in a hash table, in bytes."""
    size = F.lit(16).cast("bigint")
    if isinstance(data_type, StructType):
        return size + sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        item_sizes = F.transform(
            value, lambda item: _estimate_value_bytes(item, data_type.elementType)
        )
        return F.coalesce(F.aggregate(item_sizes, size, lambda acc, x: acc + x), size)
    if isinstance(data_type, (StringType, BinaryType)):
        return size + F.coalesce(F.octet_length(value), F.lit(0))
    return size


def _salted_join(
    rows: DataFrame, entries: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with hot keys salted across tasks, replicating their lookup entries for each salt.

    The salt hashes the row's values, to split a key confined to one input partition, together with
    the partition ID, to split duplicate rows. It is deterministic, so a retried task sends each row
    to the same partition.
    """
    typed_keys = [F.col(name).try_cast(rows.schema[name].dataType) for name in keys]
    key_bucket = F.pmod(F.xxhash64(*typed_keys), _KEY_CELLS)
    counts = rows.select(key_bucket.alias("key")).rollup("key").count()
    sizes = dict(counts.orderBy(F.desc("count")).take(_SALTED_KEYS + 1))
    total_rows = sizes.pop(None, 0)
    num_tasks = estimate_task_count(rows.sparkSession, total_rows)
    num_partitions = max(get_shuffle_partitions(rows), num_tasks)
    hot_buckets = [
        bucket
        for bucket, size in sizes.items()
        if size > _SALTED_SHARE_OF_TASK * total_rows / num_partitions
    ]

    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if num_tasks > rows.sparkSession.sparkContext.defaultParallelism:
            left = left.repartition(num_partitions, *on)
            right = right.repartition(num_partitions, *on)
        return left.join(right, on, how)

    if not hot_buckets:
        return join(rows, entries, list(keys))
    # Use SQL strings, because building a thousand literals one by one takes seconds.
    hot_buckets_sql = ", ".join(f"{bucket}L" for bucket in hot_buckets)
    rows_per_salt = math.ceil(total_rows / num_partitions / _SALTS_PER_TASK)
    salt_counts_sql = ", ".join(
        f"{bucket}L, {math.ceil(sizes[bucket] / rows_per_salt)}"
        for bucket in hot_buckets
    )
    num_salts = F.expr(
        f"if(_key IN ({hot_buckets_sql}), map({salt_counts_sql})[_key], 1)"
    )
    hashable_columns = [
        name for name, dtype in rows.dtypes if not _UNHASHABLE.search(dtype)
    ]
    salt = F.pmod(F.hash(F.spark_partition_id(), *hashable_columns), num_salts)
    salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    left = rows.withColumn("_key", key_bucket).select(
        *rows.columns, salt.alias("_salt")
    )
    right = entries.withColumn("_key", key_bucket).select(
        *entries.columns, salts.alias("_salt")
    )
    return join(left, right, [*keys, "_salt"]).drop("_salt")


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join of distinct rows, where a key may be hot on both sides.

    A hot key's matches are split into tiles of about a million rows, distributed across all tasks.
    Both sides are read twice, so they should be materialized or cheap to compute.
    """

    def count_splits(df: DataFrame, name: str) -> DataFrame:
        splits = df.groupBy(*keys).agg(
            F.ceil(F.count("*") / _ROWS_PER_TILE_SIDE).alias(name)
        )
        return splits.filter(F.col(name) > 1)

    hot_keys = materialize(
        count_splits(left, "_row").join(
            count_splits(right, "_column"), list(keys), "full"
        )
    )
    if hot_keys.isEmpty():
        return left.join(right, list(keys))
    tile_keys = [*keys, "_row", "_column"]

    def assign_tiles(df: DataFrame, split_axis: str, replicated_axis: str) -> DataFrame:
        return (
            lookup_join(df, hot_keys, keys)
            .fillna(1, [split_axis, replicated_axis])
            .withColumn(split_axis, F.pmod(F.xxhash64(*df.columns), F.col(split_axis)))
            .withColumn(
                replicated_axis,
                F.explode(F.sequence(F.lit(0), F.col(replicated_axis) - 1)),
            )
            .repartition(get_shuffle_partitions(df), *tile_keys)
        )

    matches = assign_tiles(left, "_row", "_column").join(
        assign_tiles(right, "_column", "_row"), tile_keys
    )
    return matches.drop("_row", "_column")
