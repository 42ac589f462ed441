"""Queries that count requests, detect bots and tag stored events."""

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from botsieve import schemas
from botsieve.functions.times import DAY, HOUR
from botsieve.jobs.counts import IncrementalCounts, split_into_loads
from botsieve.jobs.tagged import EventTable, RevisableTags, append_tagged
from botsieve.operators import changes, counting, detection, tagging
from botsieve.plans import sql
from botsieve.rules import RUNNING, WINDOWED
from botsieve.session import materialize, new_folder_path
from botsieve.sources.captures import read_events, read_registry, read_table
from botsieve.sources.external import ConnectorSink


def flagged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each event with whether its IP reached the request threshold in any window."""
    events = read_events(spark, data_dir)
    return tagging.tag_events(events, materialize(detection.find_offenders(events)))


FLAGGED_EVENTS_SQL = f"""
WITH {sql.OFFENDERS_CTE}
SELECT ip, category_id, {sql.to_utc("unix_time")} AS unix_time, type, requests IS NOT NULL AS is_bot
FROM ad_events LEFT JOIN offenders USING (ip)
"""


def window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the first and last second of its window."""
    return counting.window_bounds(read_events(spark, data_dir).drop("received_at"))


WINDOW_BOUNDS_SQL = f"""
SELECT {sql.at("w")} AS time_from, {sql.at("w + 9")} AS time_to,
       {sql.to_utc("unix_time")} AS unix_time, category_id, ip, type
FROM (SELECT *, {sql.floor_to_multiple(sql.epoch_seconds("unix_time"), 10)} AS w FROM ad_events)
"""


def window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per IP in 10-second tumbling windows."""
    return counting.window_counts(read_events(spark, data_dir))


WINDOW_COUNTS_SQL = f"""
WITH {sql.COUNTS_CTE}
SELECT {sql.at("w")} AS window_start, {sql.at("w + 10")} AS window_end, ip, n AS requests
FROM counts
"""


def threshold_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return window counts at or above the threshold (windowed rule)."""
    return detection.filter_violations(window_counts(spark, data_dir), WINDOWED)


THRESHOLD_INCLUSIVE_SQL = f"{WINDOW_COUNTS_SQL} WHERE n >= 20"


def threshold_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return window counts strictly above the threshold (running rule)."""
    return detection.filter_violations(window_counts(spark, data_dir), RUNNING)


THRESHOLD_STRICT_SQL = f"{WINDOW_COUNTS_SQL} WHERE n > 20"


def offending_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return windows where an IP reached the threshold, flagging those where it was exceeded."""
    above_threshold = detection.violates_threshold(RUNNING).alias("above_threshold")
    return threshold_inclusive(spark, data_dir).select(
        "window_start", "ip", "requests", above_threshold
    )


OFFENDING_WINDOWS_SQL = f"""
WITH {sql.COUNTS_CTE}
SELECT {sql.at("w")} AS window_start, ip, n AS requests, n > 20 AS above_threshold
FROM counts WHERE n >= 20
"""


def one_per_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum window count for each offending IP."""
    return detection.find_offenders(read_events(spark, data_dir))


ONE_PER_IP_SQL = f"WITH {sql.OFFENDERS_CTE} FROM offenders"


def running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its window and running count per IP and window, in event-time order."""
    return counting.running_counts(read_events(spark, data_dir))


RUNNING_COUNTS_SQL = sql.numbered_events_sql(sql.EVENT_ORDER)


def peak_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak running count and its event per IP and window, in event-time order."""
    return counting.get_window_peaks(read_events(spark, data_dir), counting.EVENT_ORDER)


def _window_peaks_sql(running_counts_sql: str) -> str:
    return f"""
SELECT time_from, time_to, ip, running_count AS requests, unix_time, category_id, type
FROM ({running_counts_sql}) QUALIFY running_count = max(running_count) OVER (PARTITION BY ip, time_from)
"""


PEAK_PER_WINDOW_SQL = _window_peaks_sql(RUNNING_COUNTS_SQL)


def window_peak_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak running count and its event per IP and window, in arrival order."""
    return counting.get_window_peaks(
        read_events(spark, data_dir), counting.ARRIVAL_ORDER
    )


WINDOW_PEAK_EVENTS_SQL = _window_peaks_sql(sql.numbered_events_sql(sql.ARRIVAL_ORDER))


def window_counts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge events into a stored table of window counts, in 6-hour loads."""
    counts = IncrementalCounts(spark, new_folder_path(spark, "counts"))
    for load_start, events in split_into_loads(read_events(spark, data_dir)):
        counts.merge_load(load_start, events)
    return counts.read()


WINDOW_COUNTS_INCREMENTAL_SQL = f"""
WITH {sql.TIMED_CTE}
SELECT {sql.at("w")} AS window_start, ip, count(*) AS requests, count(DISTINCT slot) AS loads,
       {sql.at("max(slot)")} AS last_load
FROM (SELECT *, {sql.floor_to_multiple("(clock - 5)", 21600)} AS slot FROM timed) GROUP BY w, ip
"""


def tag_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each event with whether its IP is in the registry."""
    return tagging.tag_events(
        read_events(spark, data_dir), read_registry(spark, data_dir)
    )


TAG_EVENTS_SQL = f"""
SELECT ip, category_id, {sql.to_utc("unix_time")} AS unix_time, type, added_time IS NOT NULL AS is_bot
FROM ad_events LEFT JOIN bot_registry USING (ip)
"""


def tag_events_by_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag events against the registry, append them to a table and return its contents."""
    events = read_events(spark, data_dir)
    registry = read_registry(spark, data_dir)
    return append_tagged(
        events, registry, new_folder_path(spark, "tagged"), load_id=0
    ).read()


TAG_EVENTS_BY_REGISTRY_SQL = TAG_EVENTS_SQL


def tagged_sink(
    spark: SparkSession, data_dir: str, connector: str = "orc"
) -> DataFrame:
    """Append tagged events through a Spark connector and read them back."""
    sink = ConnectorSink(connector, {"path": new_folder_path(spark, "tagged")})
    sink.write(flagged_events(spark, data_dir), batch_id=0)
    return sink.read(spark, schemas.TAGGED_EVENT)


TAGGED_SINK_SQL = FLAGGED_EVENTS_SQL


def event_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append tagged events in hourly loads and compact the table daily by event date."""
    table = EventTable(spark, new_folder_path(spark, "events"))
    registry = read_registry(spark, data_dir)
    hourly_loads = split_into_loads(read_events(spark, data_dir), HOUR)
    for _, loads_in_day in groupby(hourly_loads, key=lambda load: load[0] // DAY):
        for load_start, events in loads_in_day:
            table.append(events, registry, batch_id=load_start)
        table.compact()
    return table.read()


EVENT_TABLE_COMPACTION_SQL = f"""
SELECT CAST({sql.to_utc("unix_time")} AS DATE) AS event_date, {sql.to_utc("received_at")} AS received_at,
       ip, category_id, {sql.to_utc("unix_time")} AS unix_time, type, added_time IS NOT NULL AS is_bot
FROM ad_events LEFT JOIN bot_registry USING (ip)
"""


def tagged_table_retag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store tagged events, apply all registry changes and retag the stored events."""
    registry = read_registry(spark, data_dir)
    tags = RevisableTags(spark, new_folder_path(spark, "tagged"))
    tags.store(read_events(spark, data_dir), registry)
    latest_changes = changes.latest_changes(
        read_table(spark, data_dir, "registry_changes")
    )
    tags.retag(materialize(changes.apply_latest_changes(registry, latest_changes)))
    return tags.read()


TAGGED_TABLE_RETAG_SQL = f"""
WITH {sql.UPDATED_REGISTRY_CTE}
SELECT ip, category_id, unix_time, type, added_time IS NOT NULL AS is_bot,
       (added_time IS NOT NULL) != stored.is_bot AS revised
FROM ({TAG_EVENTS_SQL}) stored LEFT JOIN amended USING (ip)
"""


def tag_events_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each event with whether its IP was listed as of the event time."""
    return tagging.tag_by_event_time(read_events(spark, data_dir))


TAG_EVENTS_BY_EVENT_TIME_SQL = f"""
WITH {sql.DETECTED_SECONDS_CTE}
SELECT e.ip, category_id, {sql.to_utc("unix_time")} AS unix_time, type,
       coalesce(t - d <= 600, false) AS is_bot, if(is_bot, {sql.at("d")}, NULL) AS detected_at
FROM (SELECT *, {sql.epoch_seconds("unix_time")} AS t FROM ad_events) e
ASOF LEFT JOIN detected ON e.ip = detected.ip AND t >= d
"""


def listing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods when each IP was listed as a bot, to identify repeat offenders."""
    return detection.listing_periods(read_events(spark, data_dir))


LISTING_PERIODS_SQL = f"""
WITH {sql.DETECTED_SECONDS_CTE},
opened AS (
    SELECT *, coalesce(d - lag(d) OVER (PARTITION BY ip ORDER BY d) > 600, true) AS opens
    FROM detected),
periods AS (
    SELECT ip, period_no, min(d) AS since, max(d) + 600 AS until
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ip ORDER BY d) AS period_no
          FROM opened)
    GROUP BY ALL)
SELECT ip, period_no, {sql.at("since")} AS listed_from, {sql.at("until")} AS listed_until,
       count(*) AS events
FROM periods JOIN timed USING (ip) WHERE t BETWEEN since AND until GROUP BY ALL
"""
