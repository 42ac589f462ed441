"""Traffic reports by hour and ad category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions.addresses import is_ipv4
from botsieve.functions.times import HOUR, slot_start, utc_date, utc_hour
from botsieve.operators.counting import countable_events, is_click, is_view
from botsieve.operators.detection import find_offenders
from botsieve.operators.ordered import in_time_segments
from botsieve.operators.tagging import with_listed_flag
from botsieve.rules import WINDOWED, Rule
from botsieve.session import materialize

# The cube's grains, indexed by grouping ID.
_GRAINS = ["hour_category", "hour", "category", "total"]


def bot_share_rollup(events: DataFrame, rule: Rule = WINDOWED) -> DataFrame:
    """Compute the offenders' share of events by hour and category, by each alone and overall."""
    flagged = with_listed_flag(
        countable_events(events), materialize(find_offenders(events, rule))
    )
    bot = F.when(F.col("is_bot"), F.col("ip")).alias("bot")
    counts = flagged.groupBy(
        utc_hour("unix_time").alias("hour_start"), "category_id", bot
    ).count()
    return (
        counts.cube("hour_start", "category_id")
        .agg(
            F.lit(_GRAINS)[F.grouping_id().cast("int")].alias("grain"),
            F.sum("count").alias("events"),
            F.sum(F.expr("if(bot IS NULL, 0, count)")).alias("bot_events"),
            F.count_distinct("bot").alias("bots"),
        )
        .withColumn("bot_share", F.expr("bot_events / events"))
        .select(
            "grain",
            "hour_start",
            "category_id",
            "events",
            "bot_events",
            "bots",
            "bot_share",
        )
    )


def category_click_rates(
    events: DataFrame, registry: DataFrame, rule: Rule = WINDOWED
) -> DataFrame:
    """Compute daily clicks per view by category, with and without offenders and registry IPs."""
    bots = materialize(
        find_offenders(events, rule)
        .select("ip")
        .union(registry.select("ip"))
        .distinct()
    )
    ad_events = countable_events(events).filter(
        F.col("category_id").isNotNull() & (is_click() | is_view())
    )
    is_human = ~F.col("is_bot")
    return (
        with_listed_flag(ad_events, bots)
        .groupBy(utc_date("unix_time").alias("event_date"), "category_id")
        .agg(
            F.count_if(is_click()).alias("all_clicks"),
            F.count_if(is_view()).alias("all_views"),
            F.count_if(is_click() & is_human).alias("clean_clicks"),
            F.count_if(is_view() & is_human).alias("clean_views"),
        )
        .withColumn("raw_rate", F.try_divide("all_clicks", "all_views"))
        .withColumn("clean_rate", F.try_divide("clean_clicks", "clean_views"))
    )


def category_click_spikes(
    events: DataFrame,
    slot_seconds: int = 600,
    lookback_seconds: int = HOUR,
    min_clicks: int = 20,
    rate_factor: int = 3,
) -> DataFrame:
    """Find time slots where a category's click rate exceeds ``rate_factor`` times its prior rate."""
    slot_counts = (
        countable_events(events)
        .filter(F.col("category_id").isNotNull() & is_click())
        .groupBy(
            "category_id", slot_start("unix_time", slot_seconds).alias("slot"), "ip"
        )
        .count()
        .groupBy("category_id", "slot")
        .agg(
            F.sum("count").alias("click_count"),
            F.count("*").alias("addresses"),
            F.min(F.struct(-F.col("count"), "ip")).ip.alias("top_ip"),
        )
    )
    window = Window.partitionBy("category_id", "segment").orderBy("slot")
    prior_clicks = F.sum("click_count").over(window.rangeBetween(-lookback_seconds, -1))
    clicks = F.col("click_count")
    is_spike = clicks * lookback_seconds > F.col("prior_clicks") * (
        rate_factor * slot_seconds
    )
    return (
        in_time_segments(
            slot_counts, ["category_id"], "slot", look_back=lookback_seconds
        )
        .withColumn("prior_clicks", F.coalesce(prior_clicks, F.lit(0)))
        .filter(F.col("own") & (clicks >= min_clicks) & is_spike)
        .withColumn("slot_start", F.timestamp_seconds("slot"))
        .select(
            "category_id",
            "slot_start",
            "click_count",
            "prior_clicks",
            "addresses",
            "top_ip",
        )
    )


def event_quality(events: DataFrame, max_delay_seconds: int = 20) -> DataFrame:
    """Count the events with each data quality issue that affects detection, per arrival hour."""
    delay_micros = F.unix_micros("received_at") - F.unix_micros("unix_time")
    issues = {
        "incomplete": F.expr(" OR ".join(f"{name} IS NULL" for name in events.columns)),
        "odd_ip": ~is_ipv4("ip"),
        "odd_type": ~F.col("type").isin("click", "view"),
        "from_future": delay_micros < 0,
        "delayed": delay_micros > max_delay_seconds * 1_000_000,
    }
    count = F.col("count")
    return (
        events.groupBy(*events.columns)
        .count()
        .groupBy(utc_hour("received_at").alias("hour_start"))
        .agg(
            F.sum(count).alias("events"),
            *(
                F.sum(F.when(cond, count).otherwise(0)).alias(name)
                for name, cond in issues.items()
            ),
            F.sum(count - 1).alias("repeats"),
        )
    )
