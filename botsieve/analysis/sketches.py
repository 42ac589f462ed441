"""Approximate analytics using sketches, which avoid storing a counter or a row per IP."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.functions.times import DAY, HOUR, utc_date, utc_hour
from botsieve.operators.counting import countable_events
from botsieve.operators.joins import lookup_join
from botsieve.sources.stored import AppendTable, SnapshotTable

_SKETCH_MERGE_PARTITIONS = 512


class ReachSketches:
    """Persisted HyperLogLog sketches of the distinct IPs per category and hour.

    Each sketch takes at most 8 KiB and has a relative error of about 0.8%. Merging adds no error,
    so loads may overlap in time, and daily and overall rollups never rescan the events.
    """

    _LOG_REGISTERS = 14

    def __init__(self, spark: SparkSession, path: str):
        schema = "category_id INT, hour_start TIMESTAMP, events BIGINT, sketch BINARY"
        self._table = AppendTable(spark, path, schema)

    def add(self, events: DataFrame, load_id: int) -> None:
        """Append hourly sketches for a load of events. Idempotent per ``load_id``."""
        # Hash the IP first: HLL sketches ignore empty strings, which must count like any other IP.
        sketch = F.hll_sketch_agg(F.xxhash64("ip"), self._LOG_REGISTERS)
        hourly_sketches = (
            countable_events(events)
            .filter("category_id IS NOT NULL")
            .groupBy("category_id", utc_hour("unix_time").alias("hour_start"))
            .agg(F.count("*").alias("events"), sketch.alias("sketch"))
        )
        self._table.write(hourly_sketches, load_id)

    def reach(self) -> DataFrame:
        """Return exact event counts and approximate distinct IP counts per category.

        Results are rolled up by hour, by day and overall (``all``).
        """
        day = utc_date("hour_start").cast("string")
        hour_of_day = (F.pmod(F.unix_seconds("hour_start"), DAY) / HOUR).cast("int")
        periods = F.array(
            F.format_string("%sT%02d", day, hour_of_day), day, F.lit("all")
        )
        return (
            self._table.read()
            .withColumn("period_name", F.explode(periods))
            .groupBy("category_id", "period_name")
            .agg(
                F.sum("events").alias("events"),
                F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("addresses"),
            )
        )


def heavy_hitters(events: DataFrame, share: float = 0.002) -> DataFrame:
    """Return every IP with more than ``share`` of the events, and none with less than half that.

    Builds frequent-items sketches in a single pass, with an error below ``share / 4``. They are
    merged in two stages so that no task receives a sketch from every input partition.
    """
    max_tracked = math.ceil(16 / share)
    top_k = math.ceil(2 / share)
    sketch = F.expr(f"approx_top_k_accumulate(ip, {max_tracked})")
    top_k_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    return (
        events.filter("ip IS NOT NULL")
        .select(
            "ip", (F.spark_partition_id() % _SKETCH_MERGE_PARTITIONS).alias("merger")
        )
        .groupBy("merger")
        .agg(sketch.alias("sketch"), F.count("*").alias("seen"))
        # Group by a constant: combining sketches fails in a global aggregation on empty input.
        .groupBy(F.lit("all"))
        .agg(F.expr(top_k_sql).alias("top"), F.sum("seen").alias("total_events"))
        .select(F.inline("top").alias("ip", "requests"), "total_events")
        .filter(F.col("requests") >= F.col("total_events") * (0.75 * share))
    )


class RegistryBloomFilter:
    """A persisted split-block Bloom filter of the registry's IPs, using under 2 bytes per entry.

    Each IP sets one bit in each of the eight words of a single block. Blocks are table rows, so
    the filter is built by an aggregation and probed by a join, and need not fit on one machine.
    The false positive rate is about 0.3%, and there are no false negatives.
    """

    _WORDS = 8
    _ENTRIES_PER_BLOCK = 40

    def __init__(self, spark: SparkSession, path: str):
        self._table = SnapshotTable(spark, path, "block INT, words ARRAY<BIGINT>")

    def build(self, registry: DataFrame) -> None:
        """Build the filter from ``registry``, overwriting any existing one."""
        num_blocks = max(1, math.ceil(registry.count() / self._ENTRIES_PER_BLOCK))
        entries = registry.select(self._block(num_blocks), F.array(*self._bits()))
        # Always write the last block, because readers derive the block count from its index.
        zero_words = F.array_repeat(F.lit(0), self._WORDS)
        last_block = registry.sparkSession.range(1).select(
            F.lit(num_blocks - 1), zero_words
        )
        words = F.array(
            *(F.bit_or(F.col("bits")[index]) for index in range(self._WORDS))
        )
        by_block = entries.union(last_block).toDF("block", "bits").groupBy("block")
        self._table.replace(by_block.agg(words.alias("words")))

    def screen(self, df: DataFrame) -> DataFrame:
        """Add a ``maybe_listed`` flag for each row's ``ip``, using only the Bloom filter."""
        blocks = self._table.read()
        block_index = self._block(1 + (blocks.agg(F.max("block")).collect()[0][0] or 0))
        maybe_listed = F.col("words").isNotNull()
        for index, mask in enumerate(self._bits()):
            maybe_listed &= F.col("words")[index].bitwiseAND(mask) != 0
        joined = lookup_join(df.withColumn("block", block_index), blocks, ["block"])
        return joined.select(*df.columns, maybe_listed.alias("maybe_listed"))

    @staticmethod
    def _block(num_blocks: int) -> Column:
        return F.pmod(F.xxhash64("ip"), num_blocks).cast("int")

    def _bits(self) -> list[Column]:
        """Return one single-bit mask per word, each positioned by six bits of a second hash."""
        return [
            F.expr(
                f"shiftleft(1L, CAST(shiftright(xxhash64(1, ip), {6 * index}) & 63 AS INT))"
            )
            for index in range(self._WORDS)
        ]
