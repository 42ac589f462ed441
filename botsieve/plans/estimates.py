"""Approximate queries over sketches and histograms, with known error bounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.analysis import rates, sketches
from botsieve.analysis.lookalikes import bot_lookalikes
from botsieve.plans import sql
from botsieve.session import new_folder_path
from botsieve.sources.captures import read_events, read_registry


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly, daily and overall distinct IP counts per category from sketches."""
    reach_sketches = sketches.ReachSketches(spark, new_folder_path(spark, "reach"))
    reach_sketches.add(read_events(spark, data_dir), load_id=0)
    return reach_sketches.reach()


def approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter IPs without maintaining a counter per IP."""
    return sketches.heavy_hitters(read_events(spark, data_dir))


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly quantiles of the window counts for comparison with the threshold."""
    return rates.rate_quantiles(rates.rate_histogram(read_events(spark, data_dir)))


APPROX_RATE_QUANTILES_SQL = f"""
WITH {sql.COUNTS_CTE},
hours AS (
    SELECT {sql.at(sql.floor_to_multiple("w", 3600))} AS hour_start, list(n ORDER BY n) AS sorted
    FROM counts GROUP BY ALL)
SELECT hour_start, permille, sorted[(len(sorted) * permille + 999) // 1000] AS requests,
       len(sorted) AS window_total
FROM (SELECT *, unnest([500, 900, 990, 999]) AS permille FROM hours)
"""


def approx_registry_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each source IP against a stored Bloom filter of the registry (no false negatives)."""
    bloom_filter = sketches.RegistryBloomFilter(spark, new_folder_path(spark, "filter"))
    bloom_filter.build(read_registry(spark, data_dir))
    events_by_ip = read_events(spark, data_dir).filter("ip IS NOT NULL").groupBy("ip")
    return bloom_filter.screen(events_by_ip.agg(F.count("*").alias("events")))


def approx_bot_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unflagged IPs that visit nearly the same categories as a detected bot."""
    return bot_lookalikes(read_events(spark, data_dir))
