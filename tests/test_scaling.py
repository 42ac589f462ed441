"""Skew-handling operators return exact results and distribute hot keys across tasks."""

import random
from collections import defaultdict
from itertools import pairwise
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from botsieve.operators import counting, joins, ordered
from botsieve.operators.components import connected_components
from botsieve.plans.detection import window_counts
from botsieve.plans.topic import consumer_lag, topic_offset_gaps
from botsieve.session import overriding
from botsieve.streaming.counts import RunningCountJob
from tests.traffic import assert_rows, frame, collect_rows


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def task_sizes(df) -> list[int]:
    with overriding(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_counts_df = (
            df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
        )
        return [size for _, size in collect_rows(partition_counts_df)]


def largest_task_share(df) -> float:
    sizes = task_sizes(df)
    return max(sizes) / sum(sizes)


@pytest.fixture
def many_tasks(spark, no_broadcast):
    with overriding(spark, {"spark.sql.shuffle.partitions": "64"}):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where 90% of rows share one key and some keys are null."""
    return spark.range(0, 4000, 1, 8).selectExpr(
        "if(id % 10 = 0, nullif(id % 70, 60), 7) AS key"
    )


@pytest.fixture
def entries(spark):
    """Return a lookup table whose INT join keys hash differently from equal BIGINTs in `skewed`."""
    rows = [(7, "hot"), (7, "twice"), (10, "cold"), (99, "unused")]
    return frame(spark, rows, "key INT, note STRING")


def test_small_lookup_table_is_broadcast(skewed, entries):
    plan = get_physical_plan(joins.lookup_join(skewed, entries, ["key"]))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, entries, no_broadcast, how):
    salted_df = joins.lookup_join(skewed, entries, ["key"], how)
    assert "Broadcast" not in get_physical_plan(salted_df)
    assert_rows(salted_df, collect_rows(skewed.join(entries, ["key"], how)))


def test_salted_lookup_distributes_hot_key(skewed, entries, no_broadcast):
    assert largest_task_share(skewed.join(entries, ["key"], "left")) > 0.9
    assert largest_task_share(joins.lookup_join(skewed, entries, ["key"])) < 0.6


def test_salted_lookup_distributes_hot_key_from_single_partition(spark, many_tasks):
    df = spark.range(0, 100_000, 1, 10).selectExpr("if(id < 10000, 7, id) AS key", "id")
    lookup_df = spark.range(0, 100_000, 7).selectExpr("id AS key", "-id AS note")
    joined_df = joins.lookup_join(df, lookup_df, ["key"])
    sizes = task_sizes(joined_df)
    assert max(sizes) < 2 * median(sizes)
    assert_rows(joined_df, collect_rows(df.join(lookup_df, ["key"], "left")))


def test_hot_ip_in_single_batch_is_ranked_across_tasks(spark, many_tasks):
    events_df = spark.range(100_000).selectExpr(
        "timestamp_micros(id * 50) AS received_at",
        "timestamp_seconds(id % 5) AS unix_time",
        "1 AS category_id",
        "if(id % 10 = 0, 'hot', string(id % 9999)) AS ip",
        "'click' AS type",
    )
    batched_df = counting.with_arrival_slot(counting.assign_batches(events_df))
    times = RunningCountJob.times
    updates_df = counting.add_running_totals(counting.gains(batched_df, times), times)
    ranked_df = counting.ranked_by_arrival(batched_df, updates_df, times)
    sizes = task_sizes(ranked_df.filter("before >= 0"))
    assert max(sizes) < 2 * median(sizes)
    preceding_count = (
        F.row_number().over(Window.partitionBy("ip").orderBy("received_at")) - 1
    )
    expected = collect_rows(events_df.select("ip", "unix_time", preceding_count))
    assert_rows(ranked_df.select("ip", "unix_time", "before"), expected)


@pytest.mark.parametrize(
    ("query", "scans"), [(consumer_lag, 2), (topic_offset_gaps, 1)]
)
def test_nested_segments_do_not_rescan_tables(spark, small_dir, query, scans):
    assert get_physical_plan(query(spark, small_dir)).count("FileScan") == scans


def test_tiled_join_distributes_hot_key_and_matches_plain_join(spark, no_broadcast):
    left_df = spark.range(3600).selectExpr("if(id < 3500, 0, id % 3) AS key", "id AS a")
    right_df = spark.range(2300).selectExpr(
        "if(id < 2200, 0, id % 5) AS key", "id AS b"
    )
    tiled_df = joins.tiled_join(left_df, right_df, ["key"])
    plain_df = left_df.join(right_df, "key")
    checksum_exprs = ["count(*)", "bit_xor(xxhash64(key, a, b))"]
    assert_rows(
        tiled_df.selectExpr(*checksum_exprs),
        collect_rows(plain_df.selectExpr(*checksum_exprs)),
    )
    assert largest_task_share(tiled_df) < 0.6


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("lengths", [[], [7], [64, 4]])
def test_segmented_sums_and_maxima_match_single_window(spark, keys, lengths):
    df = spark.range(-200, 200).selectExpr(
        "id", "id % 3 AS key", "nullif(hash(id) % 5, 0) AS v"
    )
    segments = [F.floor(F.col("id") / length) for length in lengths]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_sum = F.coalesce(F.sum("v").over(preceding_window), F.lit(0))
    expected_df = df.select("*", preceding_sum, F.max("v").over(preceding_window))
    result_df = ordered.with_preceding_aggregates(
        df, keys, segments, ["id"], {"sum": "v"}, {"max": "v"}
    )
    assert_rows(result_df, collect_rows(expected_df))


def test_equal_scores_share_a_rank(spark):
    scores = [5.0, 5.0, 1e300, -2.5, -2.5000001, 0.0, 5.0000001, 1e-12]
    df = frame(spark, [(score,) for score in scores], "score DOUBLE")
    ranked_df = ordered.with_rank(df, "score", "rank")
    assert_rows(
        ranked_df, [(s, 1 + sum(other > s for other in scores)) for s in scores]
    )


def test_connected_components_of_long_chains_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [*pairwise(range(300)), *pairwise(rng.sample(range(300, 600), 300))]
    edges += [tuple(rng.sample(range(600, 900), 2)) for _ in range(160)]
    component_by_node = defaultdict(set)
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b] | {a, b}
        component_by_node.update(dict.fromkeys(merged, merged))
    result_df = connected_components(frame(spark, edges + edges[:9], "a INT, b INT"))
    assert_rows(
        result_df,
        [(node, min(component)) for node, component in component_by_node.items()],
    )


def test_window_counts_reads_two_columns_and_shuffles_once(spark, small_dir):
    plan = get_physical_plan(window_counts(spark, small_dir))
    assert "ReadSchema: struct<unix_time:timestamp,ip:string>" in plan
    assert "PushedFilters: [IsNotNull(ip), IsNotNull(unix_time)]" in plan
    assert "partial_count" in plan
    assert plan.count("Exchange") == 1
