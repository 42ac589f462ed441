"""Offset gap, unread record and consumer lag reports for a captured topic and its commits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.functions.times import HOUR, slot_start
from botsieve.operators.joins import lookup_join
from botsieve.operators.ordered import with_preceding_aggregates
from botsieve.session import materialize

# Offsets are sorted in blocks of 2**12, and those blocks in groups of 2**16.
_OFFSET_SHIFTS = (28, 12)


def committed_positions(commits: DataFrame) -> DataFrame:
    """Return the latest committed offset per consumer group and partition, even if it rewinds."""
    latest_offset = F.max(F.struct("committed_at", "next_offset")).next_offset
    return commits.groupBy("group_name", "partition_id").agg(
        latest_offset.alias("position")
    )


def unread_records(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the records that each consumer group would read on restart.

    A group with no committed offset starts at the end of the partition.
    """
    positions = materialize(committed_positions(commits))
    return (
        lookup_join(records, positions, ["partition_id"], "inner")
        .filter("record_offset >= position")
        .select("group_name", "partition_id", "record_offset", "payload")
        .distinct()
    )


def offset_gaps(records: DataFrame) -> DataFrame:
    """Return the missing offset ranges per partition, with the arrival times on either side."""
    offsets = with_preceding_aggregates(
        records.select("partition_id", "record_offset", "received_at").distinct(),
        keys=["partition_id"],
        segments=[F.shiftright("record_offset", bits) for bits in _OFFSET_SHIFTS],
        order=["record_offset"],
        maxima={"below": F.struct("record_offset", "received_at")},
    )
    return offsets.filter("below.record_offset + 1 < record_offset").selectExpr(
        "partition_id",
        "below.record_offset + 1 AS first_missing",
        "record_offset - 1 AS last_missing",
        "record_offset - 1 - below.record_offset AS missing",
        "below.received_at AS before_at",
        "received_at AS after_at",
    )


def consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the partition's end offset and the consumer lag at the time of each commit.

    Records and commits are unioned into one timeline per partition, and the end offset is a
    running maximum over it.
    """
    arrivals = records.groupBy("partition_id", F.col("received_at").alias("at")).agg(
        (F.max("record_offset") + 1).alias("reached")
    )
    distinct_commits = commits.distinct().withColumn("at", F.col("committed_at"))
    timeline = with_preceding_aggregates(
        arrivals.unionByName(distinct_commits, allowMissingColumns=True),
        keys=["partition_id"],
        segments=[slot_start("at", HOUR), F.unix_seconds("at")],
        order=["at", F.asc_nulls_last("reached")],
        maxima={"end_offset": "reached"},
    )
    return timeline.filter("committed_at IS NOT NULL").selectExpr(
        "group_name",
        "partition_id",
        "committed_at",
        "next_offset",
        "end_offset",
        "greatest(end_offset - next_offset, 0) AS records_behind",
    )
