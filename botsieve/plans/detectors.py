"""Queries that run the streaming detectors, or their individual stages, on captured traffic."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve import schemas
from botsieve.functions.times import HOUR
from botsieve.jobs.registry import open_registry
from botsieve.operators import changes
from botsieve.operators.hashes import ORIGINS
from botsieve.plans import sql
from botsieve.rules import PRESETS, RUNNING, WINDOWED, Rule
from botsieve.session import materialize, new_folder_path
from botsieve.sources.captures import read_events, read_registry, read_table
from botsieve.sources.change_log import ChangeLog, ChangeReplay
from botsieve.sources.external import ConnectorSink, recording_sink
from botsieve.sources.replay import PeriodicReplay, TableReplay
from botsieve.streaming.concurrent import ConcurrentDetector
from botsieve.streaming.detector import (
    JournalingRegistryUpdater,
    RegistryUpdater,
    TopicDetector,
)
from botsieve.streaming.health import DetectorHealthJob
from botsieve.streaming.live import LiveDetector, simulate_live_run
from botsieve.streaming.registry import ChangeLogTagger, RegistryTagger

_RELOAD_SECONDS = 8 * HOUR
_LEAST_LIVE_TRIGGERS = 3

_TOPIC_EVENTS = ", ".join(
    [
        sql.DECODED_CTE,
        sql.parsed_ctes("decoded"),
        sql.timed_cte("parsed", "partition_id, record_offset, "),
    ]
)


def _run_topic_detector(spark: SparkSession, data_dir: str, rule: Rule) -> DataFrame:
    job = TopicDetector.in_new_folder(spark, rule=rule)
    job.registry.seed(read_registry(spark, data_dir))
    return job.play(TableReplay(read_table(spark, data_dir, "topic_records"))).result()


def _tagged_topic_sql(tables: str, hits_table: str, leading_columns: str = "") -> str:
    """Build SQL that flags an event if its IP's latest registry entry is at most 600 seconds old."""
    return f"""
WITH {_TOPIC_EVENTS}, {tables}
SELECT {leading_columns} e.ip, category_id, event_time AS unix_time, type,
       coalesce(coalesce(hit.clock, added_time) >= e.clock - 600, false) AS is_bot
FROM timed e
ASOF LEFT JOIN {hits_table} hit ON e.ip = hit.ip AND e.clock >= hit.clock
LEFT JOIN bot_registry r ON e.ip = r.ip
"""


def windowed_bot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the windowed detector end to end, from raw topic records to stored, tagged events."""
    return _run_topic_detector(spark, data_dir, WINDOWED)


WINDOWED_BOT_JOB_SQL = _tagged_topic_sql(sql.WINDOWED_HITS_CTE, "windowed_hits")


def running_bot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the running-count detector end to end, from raw topic records to stored, tagged events."""
    return _run_topic_detector(spark, data_dir, RUNNING)


RUNNING_BOT_JOB_SQL = _tagged_topic_sql(sql.RUNNING_HITS_CTE, "running_hits")


def concurrent_bot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run detection and tagging as two concurrent queries that share only the registry."""
    base_dir = new_folder_path(spark, "concurrent")
    job = ConcurrentDetector(spark, f"{base_dir}/output", f"{base_dir}/work")
    job.registry.seed(read_registry(spark, data_dir))
    return job.play(TableReplay(read_table(spark, data_dir, "topic_records"))).result()


CONCURRENT_BOT_JOB_SQL = _tagged_topic_sql(
    sql.WINDOWED_HITS_CTE,
    "windowed_hits",
    f"partition_id, record_offset, {sql.at('e.clock')} AS batch_time,",
)


def stream_detector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input, rejected and late record counts and each rule's state size per micro-batch."""
    replay = TableReplay(read_table(spark, data_dir, "topic_records"))
    return DetectorHealthJob.in_new_folder(spark).play(replay).result()


STREAM_DETECTOR_HEALTH_SQL = f"""
WITH {_TOPIC_EVENTS}, {sql.WATERMARKED_CTE},
slots AS (
    SELECT {sql.floor_to_multiple(sql.epoch_seconds("received_at"), 5)} + 5 AS clock, count(*) AS records
    FROM topic_records GROUP BY ALL),
batches AS (
    SELECT clock, count(*) AS events, count(*) FILTER (late) AS late_events, max(t) AS newest
    FROM marked GROUP BY clock),
watched AS (
    SELECT *, max(newest) OVER (ORDER BY clock) - 20 AS watermark_second
    FROM slots LEFT JOIN batches USING (clock)),
counters AS (SELECT w, min(clock) AS opened FROM timed GROUP BY ip, w)
SELECT {sql.at("clock")} AS batch_time, records, records - coalesce(events, 0) AS rejected,
       coalesce(late_events, 0) AS late_events, watermark_second,
       (SELECT count(*) FROM counters WHERE opened <= clock AND w + 10 > watermark_second)
           AS windowed_counters,
       (SELECT count(*) FROM counters WHERE opened <= clock) AS running_counters
FROM watched
"""


def _run_registry_job(spark: SparkSession, data_dir: str, rule: Rule) -> DataFrame:
    job = RegistryUpdater.in_new_folder(spark, rule=rule)
    job.registry.seed(read_registry(spark, data_dir))
    return job.play(TableReplay(read_events(spark, data_dir))).result()


def _final_registry_sql(tables: str, hits_table: str, last_check_sql: str) -> str:
    """Build SQL for the latest entry per IP, excluding entries expired at their last TTL check."""
    return f"""
WITH {sql.TIMED_CTE}, {tables},
entries AS (
    SELECT ip, arg_max(n, clock) AS requests, max(clock) AS added_time FROM {hits_table} GROUP BY ip
    UNION ALL
    SELECT ip, requests, added_time FROM bot_registry ANTI JOIN {hits_table} USING (ip))
FROM entries WHERE coalesce(added_time >= ({last_check_sql}) - 600, true)
"""


def windowed_registry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final registry for the windowed rule, which deletes expired entries every batch."""
    return _run_registry_job(spark, data_dir, WINDOWED)


WINDOWED_REGISTRY_JOB_SQL = _final_registry_sql(
    sql.WINDOWED_HITS_CTE, "windowed_hits", "SELECT max(clock) FROM timed"
)


def running_registry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final registry for the running rule, which expires an IP only when seen again."""
    return _run_registry_job(spark, data_dir, RUNNING)


RUNNING_REGISTRY_JOB_SQL = _final_registry_sql(
    sql.RUNNING_HITS_CTE,
    "running_hits",
    "SELECT max(clock) FROM timed WHERE timed.ip = entries.ip",
)


def shared_registry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a registry shared with external writers and return each entry change and its cause."""
    job = JournalingRegistryUpdater.in_new_folder(spark)
    job.registry.seed(read_registry(spark, data_dir))
    first_arrivals = changes.first_arrivals(
        read_table(spark, data_dir, "registry_changes"),
        read_table(spark, data_dir, "change_arrivals"),
    )
    change_replay = ChangeReplay(materialize(first_arrivals), "received_at", job.edits)
    return job.play(
        TableReplay(read_events(spark, data_dir)), change_replay.send_before
    ).result()


SHARED_REGISTRY_JOB_SQL = f"""
WITH {sql.TIMED_CTE}, {sql.WINDOWED_HITS_CTE}, {sql.CHANGES_CTE},
batches AS (SELECT DISTINCT clock FROM timed),
arrivals AS (SELECT change_id, min(epoch_us(received_at)) AS came FROM change_arrivals GROUP BY 1),
writes AS (
    SELECT *, -(1::BIGINT << 62) AS clock FROM bot_registry
    UNION ALL BY NAME
    SELECT ip, clock, came, change_id, change_kind AS cause,
           CASE WHEN cause = 'put' THEN requests END AS requests,
           CASE WHEN cause = 'put' THEN {sql.epoch_seconds("changed")} END AS added_time
    FROM changes JOIN arrivals USING (change_id) ASOF JOIN batches ON came < clock * 1000000
    UNION ALL BY NAME
    SELECT ip, clock, 'detected' AS cause, n AS requests, clock AS added_time FROM windowed_hits),
lives AS (
    SELECT w.*, CASE WHEN added_time IS NOT NULL THEN b.clock END AS expires,
           lead(w.clock) OVER (PARTITION BY ip ORDER BY w.clock, came NULLS LAST, change_id) AS ends
    FROM writes w ASOF LEFT JOIN batches b ON greatest(added_time + 601, w.clock) <= b.clock),
states AS (
    SELECT ip, clock, cause, requests, added_time FROM lives
    WHERE clock IS DISTINCT FROM ends AND clock IS DISTINCT FROM expires
    UNION ALL
    SELECT ip, expires, 'expired', NULL, NULL FROM lives
    WHERE expires < coalesce(ends, expires + 1))
SELECT {sql.at("clock")} AS batch_time, ip, cause, requests, added_time
FROM (
    FROM states WINDOW entry AS (PARTITION BY ip ORDER BY clock)
    QUALIFY requests IS DISTINCT FROM lag(requests) OVER entry
         OR added_time IS DISTINCT FROM lag(added_time) OVER entry)
WHERE cause IS NOT NULL
"""


def _tagged_by_changes_sql(period_seconds: int) -> str:
    """Build SQL that tags each event using registry changes made before its arrival period ends."""
    period_start = sql.floor_to_multiple(
        sql.epoch_seconds("received_at"), period_seconds
    )
    return f"""
WITH {sql.CHANGES_CTE},
states AS (SELECT ip, changed, arg_max(change_kind, change_id) AS kind FROM changes GROUP BY ALL),
clocked AS (SELECT *, {sql.at(f"{period_start} + {period_seconds}")} AS clock FROM ad_events)
SELECT e.ip, category_id, {sql.to_utc("unix_time")} AS unix_time, type,
       coalesce(kind = 'put', added_time IS NOT NULL) AS is_bot
FROM clocked e
ASOF LEFT JOIN states s ON e.ip = s.ip AND clock > changed
LEFT JOIN bot_registry r ON e.ip = r.ip
"""


def stream_tag_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag streaming events against the current registry snapshot at each trigger.

    Events arrive in 8-hour loads. Before each load, a separate writer updates the stored registry
    with the changes made before the end of that load.
    """
    registry = open_registry(spark, new_folder_path(spark, "registry"))

    def refresh_registry(batch_time: int) -> None:
        all_changes = read_table(spark, data_dir, "registry_changes")
        latest_changes = changes.latest_changes(
            all_changes.filter(F.unix_seconds("changed_at") < batch_time)
        )
        registry.replace(
            changes.apply_latest_changes(read_registry(spark, data_dir), latest_changes)
        )

    job = RegistryTagger.in_new_folder(spark, read_registry=registry.read)
    return job.play(
        PeriodicReplay(read_events(spark, data_dir), _RELOAD_SECONDS), refresh_registry
    ).result()


STREAM_TAG_EVENTS_SQL = _tagged_by_changes_sql(_RELOAD_SECONDS)


def event_tagging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag streaming events against a registry that external writers update through a change log."""
    change_log = ChangeLog(spark, new_folder_path(spark, "changes"))
    change_replay = ChangeReplay(
        read_table(spark, data_dir, "registry_changes"), "changed_at", change_log
    )
    read_initial_registry = partial(read_registry, spark, data_dir)
    job = ChangeLogTagger.in_new_folder(
        spark, read_registry=read_initial_registry, log=change_log
    )
    return job.play(
        TableReplay(read_events(spark, data_dir)), change_replay.send_before
    ).result()


EVENT_TAGGING_JOB_SQL = _tagged_by_changes_sql(WINDOWED.batch_seconds)


def live_bot_service(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Run both detectors with processing-time triggers and wall-clock time until they catch up.

    Directories under ``home`` simulate the broker, the key-value store and the event stores. The
    detectors subscribe at the latest offsets, then the capture is replayed over several triggers.
    Returns the contents of both event stores, labelled by the ``detector`` column.
    """
    home = home or new_folder_path(spark, "live")
    jobs = {}
    for name, rule in PRESETS.items():
        event_sink = ConnectorSink("orc", {"path": f"{home}/events/{name}"})
        mirror_sink = recording_sink(spark, f"{home}/hashes", ORIGINS[name])
        jobs[name] = LiveDetector(
            spark, event_sink, f"{home}/work/{name}", rule, mirror=mirror_sink
        )
        jobs[name].registry.seed(read_registry(spark, data_dir))
    records = read_table(spark, data_dir, "topic_records")
    simulate_live_run(
        TableReplay(records, least_deliveries=_LEAST_LIVE_TRIGGERS),
        home,
        *jobs.values(),
    )
    windowed_events, running_events = (
        job.tagged.read(spark, schemas.TAGGED_EVENT).select(
            F.lit(name).alias("detector"), "*"
        )
        for name, job in jobs.items()
    )
    return windowed_events.unionByName(running_events)
