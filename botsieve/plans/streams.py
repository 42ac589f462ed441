"""Queries that run the streaming counters and monitors over captured events."""

from pyspark.sql import DataFrame, SparkSession

from botsieve.plans import sql
from botsieve.rules import WINDOWED
from botsieve.sources.captures import read_events
from botsieve.sources.replay import TableReplay
from botsieve.streaming import counts, monitors
from botsieve.streaming.alerts import BotAlertJob
from botsieve.streaming.base import StreamJob


def _run_replay(
    job: type[StreamJob], spark: SparkSession, data_dir: str, **settings: object
) -> DataFrame:
    replay = TableReplay(read_events(spark, data_dir))
    return job.in_new_folder(spark, **settings).play(replay).result()


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per IP and window with a 20-second watermark."""
    return _run_replay(counts.WindowCountJob, spark, data_dir)


STREAM_WINDOW_COUNTS_SQL = f"""
WITH {sql.TIMED_CTE}, {sql.WATERMARKED_CTE}
SELECT {sql.at("w")} AS window_start, {sql.at("w + 10")} AS window_end, ip, count(*) AS requests
FROM marked WHERE NOT late GROUP BY w, ip
"""


def stream_count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the window count updates from each batch."""
    return _run_replay(counts.CountUpdateJob, spark, data_dir)


STREAM_COUNT_UPDATES_SQL = f"""
WITH {sql.TIMED_CTE}, {sql.WATERMARKED_CTE}, {sql.updates("marked WHERE NOT late")}
SELECT {sql.at("clock")} AS batch_time, {sql.at("w")} AS window_start, ip, added, n AS requests
FROM updates
"""


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events dropped as late and how far behind the watermark they were."""
    return _run_replay(counts.LateEventJob, spark, data_dir)


STREAM_LATE_EVENTS_SQL = f"""
WITH {sql.TIMED_CTE}, {sql.WATERMARKED_CTE}
SELECT arrival AS received_at, event_time AS unix_time, category_id, ip, type,
       {sql.at("newest - 20")} AS watermark_time, newest - 20 - t AS seconds_behind
FROM marked WHERE late
"""


def stream_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the running count for its IP and window, counted in arrival order."""
    return _run_replay(counts.RunningCountJob, spark, data_dir)


STREAM_RUNNING_COUNTS_SQL = sql.numbered_events_sql(sql.ARRIVAL_ORDER)


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running counts with bounded state, dropping events whose window has closed."""
    return _run_replay(counts.RunningCountJob, spark, data_dir, rule=WINDOWED)


STREAM_LATE_DATA_SQL = sql.numbered_events_sql(sql.ARRIVAL_ORDER, "NOT late")


def stream_bot_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert each time an IP is newly flagged as a bot."""
    return _run_replay(BotAlertJob, spark, data_dir)


STREAM_BOT_ALERTS_SQL = f"""
WITH {sql.TIMED_CTE}, {sql.RUNNING_HITS_CTE},
alerts AS (
    FROM running_hits
    QUALIFY coalesce(clock - lag(clock) OVER (PARTITION BY ip ORDER BY clock) > 600, true))
SELECT ip, row_number() OVER (PARTITION BY ip ORDER BY clock) AS alert_no,
       {sql.at("clock")} AS alerted_at, n AS requests
FROM alerts
"""


def stream_sustained_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-minute sliding windows where an IP sent at least 30 events without a bot burst."""
    return _run_replay(monitors.SustainedRateJob, spark, data_dir)


STREAM_SUSTAINED_RATES_SQL = f"""
WITH {sql.COUNTS_CTE}
SELECT {sql.at("w - back")} AS window_start, ip, CAST(sum(n) AS BIGINT) AS requests,
       max(n) AS peak_requests
FROM (SELECT *, unnest(range(0, 60, 10)) AS back FROM counts)
GROUP BY ALL HAVING requests >= 30 AND peak_requests < 20
"""


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events by IP and flag the sessions that contain a bot burst."""
    return _run_replay(monitors.SessionizationJob, spark, data_dir)


STREAM_SESSIONS_SQL = f"""
WITH {sql.TIMED_CTE},
opened AS (
    SELECT *, coalesce(t - lag(t) OVER (PARTITION BY ip ORDER BY t) > 600, true) AS opens,
           count(*) OVER (PARTITION BY ip, w) AS n
    FROM timed)
SELECT ip, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
       count(*) FILTER (type = 'click') AS click_count, max(n) >= 20 AS has_burst
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ip ORDER BY t) AS visit FROM opened)
GROUP BY ip, visit
"""


def stream_clicks_without_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clicks with no view from the same IP and category in the preceding ten minutes."""
    return _run_replay(monitors.ClicksWithoutViewJob, spark, data_dir)


STREAM_CLICKS_WITHOUT_VIEW_SQL = f"""
WITH {sql.TIMED_CTE}
SELECT ip, category_id, event_time AS unix_time, count(*) AS click_count
FROM timed c
WHERE type = 'click' AND category_id IS NOT NULL AND NOT EXISTS (
    FROM timed v
    WHERE v.type = 'view' AND v.ip = c.ip AND v.category_id = c.category_id
      AND v.t BETWEEN c.t - 600 AND c.t)
GROUP BY ALL
"""


def stream_top_talkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten IPs by request count for each hour."""
    return _run_replay(monitors.TopTalkersJob, spark, data_dir)


STREAM_TOP_TALKERS_SQL = f"""
WITH {sql.TIMED_CTE},
hourly AS (
    SELECT date_trunc('hour', event_time) AS hour_start, ip, count(*) AS requests
    FROM timed GROUP BY ALL)
SELECT hour_start,
       CAST(row_number() OVER (PARTITION BY hour_start ORDER BY requests DESC, ip) AS INT)
           AS place,
       ip, requests, requests / sum(requests) OVER (PARTITION BY hour_start) AS traffic_share
FROM hourly QUALIFY place <= 10
"""
