"""Alerts for IP addresses that are newly detected as bots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsieve.functions.times import floor_to
from botsieve.operators.detection import filter_violations
from botsieve.operators.joins import broadcast_if_small
from botsieve.operators.ordered import with_session_number
from botsieve.rules import RUNNING, Rule
from botsieve.sources.folded import KeyedTable, address_bucket
from botsieve.sources.stored import AppendTable
from botsieve.streaming.batching import Step
from botsieve.streaming.counts import CountingJob


class BotAlertJob(CountingJob):
    """Emits one alert when an IP is listed as a bot, and no more while detections keep it listed.

    The state table holds one row per IP that has ever violated the rule, and each step reads only
    the buckets of the IPs it detects.
    """

    offences_only = True

    def __init__(
        self, spark: SparkSession, output: str, work: str, rule: Rule = RUNNING
    ):
        output_schema = (
            "ip STRING, alert_no BIGINT, alerted_at TIMESTAMP, requests BIGINT"
        )
        super().__init__(spark, AppendTable(spark, output, output_schema), work, rule)
        state_schema = "ip STRING, last BIGINT, alerts BIGINT"
        self._alerted = KeyedTable(
            spark, f"{work}/alerted", state_schema, ["ip"], address_bucket()
        )

    def count(self, batched_df: DataFrame, updates_df: DataFrame, step: Step) -> None:
        detections_df = step.keep(filter_violations(updates_df, self.rule))
        state_df = self._alerted.look_up(
            broadcast_if_small(detections_df.select("ip")), before=step.id
        )
        listings_df = step.keep(self._listings(detections_df, state_df))
        new_listings_df = listings_df.filter("alerts IS NULL")
        self.output.write(
            new_listings_df.withColumn("alerted_at", F.timestamp_seconds("first")),
            step.id,
        )
        new_state_df = listings_df.groupBy("ip").agg(
            F.max("last").alias("last"), F.max("alert_no").alias("alerts")
        )
        self._alerted.merge(new_state_df, step.id)

    def _listings(self, detections_df: DataFrame, state_df: DataFrame) -> DataFrame:
        """Sessionize detections into numbered listings. Only pre-existing ones have ``alerts`` set."""
        ttl = self.rule.ttl_seconds
        intervals_df = detections_df.groupBy(
            "ip", floor_to("clock", ttl).alias("piece")
        ).agg(
            F.min("clock").alias("first"),
            F.max("clock").alias("last"),
            F.min_by("requests", F.struct("clock", -F.col("requests"))).alias(
                "requests"
            ),
        )
        prior_intervals_df = state_df.withColumn("first", F.col("last"))
        intervals_df = intervals_df.unionByName(
            prior_intervals_df, allowMissingColumns=True
        )
        alert_no_offset = F.coalesce(
            F.max("alerts").over(Window.partitionBy("ip")) - 1, F.lit(0)
        )
        return (
            with_session_number(intervals_df, ["ip"], ttl, "listing")
            .groupBy("ip", "listing")
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.min_by("requests", "first").alias("requests"),
                F.max("alerts").alias("alerts"),
            )
            .withColumn("alert_no", F.col("listing") + alert_no_offset)
        )
