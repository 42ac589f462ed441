"""Streaming traffic monitors that complement the request count rule.

None of these jobs drops late events, so their results do not depend on arrival order.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsieve.functions.times import HOUR, floor_to, slot_start, utc_hour
from botsieve.operators.counting import (
    countable_events,
    assign_windows,
    is_click,
    is_view,
)
from botsieve.operators.detection import violates_threshold
from botsieve.operators.joins import broadcast_if_small
from botsieve.operators.ordered import with_session_number
from botsieve.rules import WINDOWED, Rule
from botsieve.sources.folded import KeyedTable
from botsieve.sources.stored import SnapshotTable
from botsieve.streaming.base import BatchwiseJob, Trigger
from botsieve.streaming.counters import split_events_and_totals, with_totals

# Duration tiers for partitioning. A session uses the smallest that fits. The last exceeds 10,000 years.
_SESSION_LENGTHS = [HOUR * 16**level for level in range(8)]


class SustainedRateJob(BatchwiseJob):
    """Detects low-and-slow bots: sliding windows that reach ``least_requests`` without a burst.

    A sliding window spans ``slices`` of the rule's windows, none of which may violate the rule.
    One state row covers that many consecutive sliding windows, so an event updates at most two
    rows instead of one per window.
    """

    cached = True

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        work: str,
        rule: Rule = WINDOWED,
        slices: int = 6,
        least_requests: int = 30,
    ):
        schema = (
            "window_start TIMESTAMP, ip STRING, requests BIGINT, peak_requests BIGINT"
        )
        hour_partition = slot_start("window_start", HOUR)
        table = KeyedTable(
            spark, output, schema, ["window_start", "ip"], hour_partition
        )
        super().__init__(spark, table, work)
        self.rule = rule
        self.slices = slices
        self.least_requests = least_requests

    def prepare(self, stream: DataFrame) -> DataFrame:
        slide_seconds = self.rule.window_seconds
        window_seconds = slide_seconds * self.slices
        earliest_start = F.col("window") - (window_seconds - slide_seconds)
        block_starts = F.sequence(
            floor_to(earliest_start, window_seconds), "window", F.lit(window_seconds)
        )
        slice_counts = [
            F.expr(
                f"count_if(window - block = {index * slide_seconds}) AS slice{index}"
            )
            for index in range(2 * self.slices - 1)
        ]
        events = assign_windows(stream, self.rule).withColumn(
            "block", F.explode(block_starts)
        )
        counts = events.groupBy("ip", "block").agg(*slice_counts)
        window_structs = []
        for index in range(self.slices):
            slice_cols = [f"slice{index + offset}" for offset in range(self.slices)]
            window_structs.append(
                F.struct(
                    F.timestamp_seconds(F.col("block") + index * slide_seconds).alias(
                        "window_start"
                    ),
                    F.expr(" + ".join(slice_cols)).alias("requests"),
                    F.array_max(F.array(*slice_cols)).alias("peak_requests"),
                )
            )
        sliding_windows = counts.select("ip", F.inline(F.array(*window_structs)))
        return sliding_windows.filter(F.col("requests") >= self.least_requests)

    def process(self, batch_df: DataFrame, trigger: Trigger) -> None:
        has_burst = violates_threshold(self.rule, "peak_requests")
        self.output.merge(batch_df.withColumn("deleted", has_burst), trigger.id)


class SessionizationJob(BatchwiseJob):
    """Sessionizes events by IP and flags sessions containing a window that violates the rule.

    Each micro-batch is pre-aggregated into one partial session per IP and ``gap_seconds``, then
    merged with the stored sessions of the same IPs, so a late event can merge two sessions.
    Sessions are partitioned by duration and start time, so a trigger reads only the partitions
    whose sessions could merge with its events.
    """

    cached = True

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        work: str,
        rule: Rule = WINDOWED,
        gap_seconds: int = 600,
    ):
        if gap_seconds < rule.window_seconds:
            raise ValueError("gap_seconds must not be shorter than the rule's window")
        schema = (
            "ip STRING, session_start TIMESTAMP, session_end TIMESTAMP, "
            "events BIGINT, click_count BIGINT, has_burst BOOLEAN"
        )
        keys = ["ip", "session_start", "session_end"]
        super().__init__(
            spark, KeyedTable(spark, output, schema, keys, self._filed_under()), work
        )
        self.rule = rule
        self.gap_seconds = gap_seconds

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = assign_windows(stream, self.rule).select(
            "ip", "window", "second", "type"
        )
        return with_totals(events, self.rule.least_offence)

    def process(self, batch_df: DataFrame, trigger: Trigger) -> None:
        partial_sessions = trigger.keep(
            self._pieces(*split_events_and_totals(batch_df))
        )
        batch_ips = broadcast_if_small(partial_sessions.select("ip"))
        stored_sessions = (
            self.output.look_up(
                batch_ips, trigger.id, self._parts_within_reach(partial_sessions)
            )
            .withColumn("first", F.unix_seconds("session_start"))
            .withColumn("last", F.unix_seconds("session_end"))
            .withColumn("key", F.struct("session_start", "session_end"))
        )
        intervals = partial_sessions.unionByName(
            stored_sessions, allowMissingColumns=True
        )
        updates = (
            with_session_number(intervals, ["ip"], self.gap_seconds, "session")
            .groupBy("ip", "session")
            .agg(
                F.struct(
                    F.timestamp_seconds(F.min("first")).alias("session_start"),
                    F.timestamp_seconds(F.max("last")).alias("session_end"),
                ).alias("new_key"),
                F.sum("events").alias("events"),
                F.sum("click_count").alias("click_count"),
                F.bool_or("has_burst").alias("has_burst"),
                F.collect_list("key").alias("old_keys"),
                F.count("piece").alias("new_pieces"),
            )
            .filter("new_pieces > 0")
            .withColumn("key", F.explode(F.array_union("old_keys", F.array("new_key"))))
        )
        self.output.merge(
            updates.selectExpr("*", "key.*", "key != new_key AS deleted"), trigger.id
        )

    @staticmethod
    def _filed_under() -> Column:
        """Return the partition key: session start floored to its duration tier, plus the tier index."""
        start = F.unix_seconds("session_start")
        end = F.unix_seconds("session_end")
        tiers = enumerate(_SESSION_LENGTHS)
        return F.coalesce(
            *(F.when(end - start <= n, floor_to(start, n) + i) for i, n in tiers)
        )

    def _parts_within_reach(self, partial_sessions: DataFrame) -> DataFrame:
        """Return the keys of partitions whose sessions could merge with ``partial_sessions``.

        A partial session is at most one gap long and merges with any session within one gap of it.
        """
        earliest, latest = (
            F.col("piece") + gaps * self.gap_seconds for gaps in (-1, 2)
        )
        partition_keys = [
            F.sequence(
                floor_to(earliest - length, length) + tier, latest + tier, F.lit(length)
            )
            for tier, length in enumerate(_SESSION_LENGTHS)
        ]
        return (
            partial_sessions.select("piece")
            .distinct()
            .select(F.explode(F.concat(*partition_keys)))
        )

    def _pieces(self, events: DataFrame, bursts: DataFrame) -> DataFrame:
        """Build partial sessions over window-aligned buckets too short to contain a session gap."""
        bucket_seconds = self.gap_seconds - self.gap_seconds % self.rule.window_seconds
        return (
            events.unionByName(bursts, allowMissingColumns=True)
            .groupBy("ip", floor_to("window", bucket_seconds).alias("piece"))
            .agg(
                F.min("second").alias("first"),
                F.max("second").alias("last"),
                F.count("second").alias("events"),
                F.count_if(is_click()).alias("click_count"),
                (F.count("total") > 0).alias("has_burst"),
            )
        )


class ClicksWithoutViewJob(BatchwiseJob):
    """Reports clicks with no recent preceding view of the same category from the same IP.

    Time is split into buckets of ``within_seconds``. To find a matching view, it is enough to check
    the first view in the click's bucket and the last view in the previous one, so the state keeps
    only those two timestamps and clicks are never joined to individual views. A late view retracts
    a reported click.
    """

    cached = True
    _STRETCH = ["ip", "category_id", "stretch"]
    _CLICK = ["ip", "category_id", "unix_time"]

    def __init__(
        self, spark: SparkSession, output: str, work: str, within_seconds: int = 600
    ):
        schema = "ip STRING, category_id INT, unix_time TIMESTAMP, click_count BIGINT"
        table = KeyedTable(
            spark, output, schema, self._CLICK, slot_start("unix_time", HOUR)
        )
        super().__init__(spark, table, work)
        self.within_seconds = within_seconds

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = (
            countable_events(stream)
            .filter("category_id IS NOT NULL")
            .filter(is_click() | is_view())
        )
        event_time = F.unix_seconds("unix_time")
        relevant_until = F.when(is_view(), event_time + self.within_seconds).otherwise(
            event_time
        )
        event_bucket = floor_to(event_time, self.within_seconds)
        buckets = F.sequence(event_bucket, relevant_until, F.lit(self.within_seconds))
        in_bucket = event_time >= F.col("stretch")
        views = (
            events.withColumn("stretch", F.explode(buckets))
            .groupBy(*self._STRETCH)
            .agg(
                F.min(F.when(is_view() & in_bucket, event_time)).alias("first_view"),
                F.max(F.when(~in_bucket, event_time)).alias("view_before"),
                F.bool_or(is_click()).alias("clicked"),
            )
            .filter("clicked")
        )
        clicks = events.filter(is_click()).select(*self._CLICK)
        return clicks.unionByName(views.drop("clicked"), allowMissingColumns=True)

    def process(self, batch_df: DataFrame, trigger: Trigger) -> None:
        views = batch_df.filter("stretch IS NOT NULL").drop("unix_time")
        clicks = batch_df.filter("stretch IS NULL").select(
            *self._CLICK, F.lit(1).alias("click_count")
        )
        affected_keys = broadcast_if_small(views.select("ip", "category_id"))
        hours = F.sequence(
            floor_to("stretch", HOUR),
            F.col("stretch") + (self.within_seconds - 1),
            F.lit(HOUR),
        )
        stored_clicks = self.output.look_up(
            affected_keys, trigger.id, views.select(F.explode(hours))
        )
        reported_clicks = stored_clicks.withColumn("reported", F.lit(True))
        click_time = F.unix_seconds("unix_time")
        has_recent_view = (F.col("first_view") <= click_time) | (
            F.col("view_before") >= click_time - self.within_seconds
        )
        updates = (
            clicks.unionByName(reported_clicks, allowMissingColumns=True)
            .groupBy(*self._CLICK)
            .agg(
                F.sum("click_count").alias("click_count"),
                F.bool_or("reported").alias("reported"),
            )
            .withColumn("stretch", floor_to(click_time, self.within_seconds))
            .join(views, self._STRETCH)
            .withColumn("deleted", F.coalesce(has_recent_view, F.lit(False)))
        )
        self.output.merge(updates.filter("reported OR NOT deleted"), trigger.id)


class TopTalkersJob(BatchwiseJob):
    """Maintains the top N IPs by request count for each hour.

    Counts only increase, so the previous ranking and the updated counts determine the new ranking.
    """

    cached = True

    def __init__(self, spark: SparkSession, output: str, work: str, places: int = 10):
        schema = "hour_start TIMESTAMP, place INT, ip STRING, requests BIGINT, traffic_share DOUBLE"
        super().__init__(spark, SnapshotTable(spark, output, schema), work)
        self.places = places

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Count requests per hour and IP. Rows with a null IP hold the hourly totals."""
        rollup_ip = F.explode(F.array("ip", F.lit(None))).alias("ip")
        events = countable_events(stream).select(
            utc_hour("unix_time").alias("hour_start"), rollup_ip
        )
        return events.groupBy("hour_start", "ip").agg(F.count("*").alias("requests"))

    def process(self, batch_df: DataFrame, trigger: Trigger) -> None:
        hourly_totals = batch_df.filter("ip IS NULL").select(
            "hour_start", F.col("requests").alias("traffic")
        )
        previous_ranking = self.output.read(before=trigger.id)
        candidates = (
            self._leaders(batch_df.filter("ip IS NOT NULL"))
            .unionByName(previous_ranking.drop("traffic_share"))
            .groupBy("hour_start", "ip")
            .agg(F.max("requests").alias("requests"))
        )
        updated = self._leaders(candidates).join(hourly_totals, "hour_start")
        updated = updated.withColumn(
            "traffic_share", F.expr("requests / traffic")
        ).drop("traffic")
        unchanged = previous_ranking.join(hourly_totals, "hour_start", "left_anti")
        self.output.replace(updated.unionByName(unchanged), trigger.id)

    def _leaders(self, counts: DataFrame) -> DataFrame:
        """Return the top N IPs per hour with their rank.

        Spark applies the limit in each task before the shuffle, avoiding a full sort of any hour.
        """
        rank_window = Window.partitionBy("hour_start").orderBy(F.desc("requests"), "ip")
        ranked = counts.withColumn("place", F.row_number().over(rank_window))
        return ranked.filter(F.col("place") <= self.places)
