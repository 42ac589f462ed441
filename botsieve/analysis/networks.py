"""Reports on IPv4 subnets and CIDR blocks. Non-IPv4 addresses are ignored."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions.addresses import ipv4_number, ipv4_text, is_ipv4, leading_octets
from botsieve.operators.counting import window_counts
from botsieve.operators.detection import violates_threshold
from botsieve.rules import WINDOWED, Rule

# Blocks are merged in two steps of this many bits, so no task sorts more than 65,536 of them.
_STEP_BITS = 16


def offending_subnets(events: DataFrame, rule: Rule = WINDOWED) -> DataFrame:
    """Return the windows in which a /24 subnet violates the threshold but none of its IPs does."""
    subnet = F.concat(leading_octets("ip", 3), F.lit(".0/24")).alias("subnet")
    return (
        window_counts(events.filter(is_ipv4("ip")), rule)
        .groupBy("window_start", subnet)
        .agg(
            F.sum("requests").alias("requests"),
            F.count("*").alias("addresses"),
            F.max("requests").alias("top_requests"),
        )
        .filter(violates_threshold(rule) & ~violates_threshold(rule, "top_requests"))
    )


def blocklist_ranges(registry: DataFrame) -> DataFrame:
    """Return the minimal set of CIDR blocks that covers exactly the blocklisted IPs."""
    hosts = registry.filter(is_ipv4("ip")).select(
        ipv4_number("ip").alias("start"), F.col("added_time").alias("latest_added")
    )
    blocks = _merge_blocks(hosts, 0)
    is_full = F.col("bits") == _STEP_BITS
    blocks = blocks.filter(~is_full).unionByName(
        _merge_blocks(blocks.filter(is_full), _STEP_BITS)
    )
    return blocks.select(
        F.concat_ws("/", ipv4_text("start"), 32 - F.col("bits")).alias("cidr"),
        F.expr("shiftleft(1L, bits)").alias("addresses"),
        "latest_added",
    )


def _merge_blocks(blocks: DataFrame, host_bits: int) -> DataFrame:
    """Merge contiguous blocks of ``2**host_bits`` IPs into the largest aligned blocks they fill."""
    block_size = 2**host_bits
    region_window = Window.partitionBy("region").orderBy("start")
    run_window = Window.partitionBy("region", "run")
    max_host_bits = f"""
        array_max(filter(
            sequence({host_bits}, {host_bits + _STEP_BITS}),
            k -> shiftleft(shiftright(start, k), k) >= run_start
                AND shiftleft(shiftright(start, k) + 1, k) <= run_end))
    """
    return (
        blocks.withColumn("region", F.shiftright("start", host_bits + _STEP_BITS))
        .withColumn(
            "run", F.shiftright("start", host_bits) - F.row_number().over(region_window)
        )
        .withColumn("run_start", F.min("start").over(run_window))
        .withColumn("run_end", F.max("start").over(run_window) + block_size)
        .withColumn("bits", F.expr(max_host_bits))
        .groupBy(
            "region",
            F.expr("shiftleft(shiftright(start, bits), bits) AS start"),
            "bits",
        )
        .agg(F.max("latest_added").alias("latest_added"))
        .drop("region")
    )
