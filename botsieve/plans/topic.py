"""Queries on the captured topic and its consumers."""

from pyspark.sql import DataFrame, SparkSession

from botsieve.analysis import offsets
from botsieve.operators import parsing
from botsieve.plans import sql
from botsieve.sources.captures import read_table
from botsieve.sources.replay import TableReplay
from botsieve.streaming.ingest import TopicArchiveJob, TopicCaptureJob, TopicIngestJob
from botsieve.streaming.live import simulate_live_run


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records")


def _read_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offset_commits")


def topic_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to a folder-backed topic at the latest offsets and store every new record."""
    job = TopicCaptureJob.in_new_folder(spark)
    simulate_live_run(
        TableReplay(_read_records(spark, data_dir)), job.work, job, every_seconds=0
    )
    return job.result()


TOPIC_SCAN_SQL = f"""
SELECT partition_id, record_offset, {sql.to_utc("received_at")} AS received_at, record_key, payload
FROM topic_records
"""


def decode_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record's payload as text."""
    return parsing.decode_value(_read_records(spark, data_dir))


def topic_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into an events table, keeping the partition and offset for lineage."""
    return (
        TopicIngestJob.in_new_folder(spark)
        .play(TableReplay(_read_records(spark, data_dir)))
        .result()
    )


TOPIC_INGEST_STREAM_SQL = f"""
WITH {sql.DECODED_CTE}, {sql.parsed_ctes("decoded")}
SELECT partition_id, record_offset, {sql.to_utc("received_at")} AS received_at,
       unix_time, category_id, ip, type
FROM parsed
"""


def topic_archive_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw topic records into a deduplicated archive."""
    return (
        TopicArchiveJob.in_new_folder(spark)
        .play(TableReplay(_read_records(spark, data_dir)))
        .result()
    )


TOPIC_ARCHIVE_ONCE_SQL = f"""
SELECT DISTINCT partition_id, record_offset, {sql.to_utc("received_at")} AS received_at,
       CAST({sql.to_utc("received_at")} AS DATE) AS received_date, record_key, payload
FROM topic_records
"""


def topic_resume_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records each consumer group must read when resuming from its committed offsets."""
    return offsets.unread_records(
        _read_records(spark, data_dir), _read_commits(spark, data_dir)
    )


TOPIC_RESUME_FROM_COMMITS_SQL = """
WITH positions AS (
    FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_name, partition_id ORDER BY committed_at DESC, next_offset DESC) = 1)
SELECT DISTINCT group_name, partition_id, record_offset, payload
FROM topic_records JOIN positions USING (partition_id) WHERE record_offset >= next_offset
"""


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the captured topic."""
    return offsets.offset_gaps(_read_records(spark, data_dir))


TOPIC_OFFSET_GAPS_SQL = f"""
SELECT partition_id, lag(record_offset) OVER offsets + 1 AS first_missing,
       record_offset - 1 AS last_missing, record_offset - first_missing AS missing,
       lag({sql.to_utc("received_at")}) OVER offsets AS before_at, {sql.to_utc("received_at")} AS after_at
FROM topic_records
WINDOW offsets AS (PARTITION BY partition_id ORDER BY record_offset)
QUALIFY missing > 0
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag at every offset commit."""
    return offsets.consumer_lag(
        _read_records(spark, data_dir), _read_commits(spark, data_dir)
    )


CONSUMER_LAG_SQL = f"""
SELECT group_name, c.partition_id, {sql.to_utc("c.committed_at")} AS committed_at, next_offset,
       max(record_offset) + 1 AS end_offset, greatest(end_offset - next_offset, 0) AS records_behind
FROM offset_commits c
LEFT JOIN topic_records r ON r.partition_id = c.partition_id AND received_at <= c.committed_at
GROUP BY group_name, c.partition_id, c.committed_at, next_offset
"""
