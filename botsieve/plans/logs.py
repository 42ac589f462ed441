"""Queries on the captured click logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.analysis import logs as audits
from botsieve.jobs import logs as jobs
from botsieve.operators import parsing
from botsieve.plans import sql
from botsieve.session import new_folder_path
from botsieve.sources import logs
from botsieve.sources.captures import read_table
from botsieve.sources.external import ConnectorSink
from botsieve.sources.folders import ScratchSpace
from botsieve.sources.replay import LogReplay
from botsieve.streaming.ingest import LogForwarder, LogIngest, LogPublisher

_PARSED = sql.parsed_ctes("log_lines")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the captured logs as text files and read back every line."""
    log_dir = new_folder_path(spark, "logs")
    logs.restore_log_files(_lines(spark, data_dir), log_dir)
    return logs.read_logs(spark, log_dir)


LOG_SCAN_SQL = "SELECT value FROM log_lines"


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the logs to a file sink that simulates the broker and read back the messages."""
    base_dir = new_folder_path(spark, "publisher")
    job = LogPublisher(
        spark, ConnectorSink("orc", {"path": f"{base_dir}/topic"}), f"{base_dir}/work"
    )
    return job.play(LogReplay(_lines(spark, data_dir))).result()


TOPIC_PUBLISH_SQL = "SELECT 'user-click-data' AS topic, value FROM log_lines"


def log_forward_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch a directory for new log files and forward every raw line exactly once."""
    return (
        LogForwarder.in_new_folder(spark)
        .play(LogReplay(_lines(spark, data_dir)))
        .result()
    )


LOG_FORWARD_JOB_SQL = TOPIC_PUBLISH_SQL


def _with_joined_fields(parsed: DataFrame) -> DataFrame:
    """Count each line's fields and join them with commas (lossless, as no value contains one)."""
    field_count = F.size("fields").alias("field_count")
    joined_fields = F.array_join("fields", ",")
    return parsed.select(
        "file_name", "line_no", field_count, joined_fields.alias("fields")
    )


def parse_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's field values by position; malformed lines yield no values."""
    return _with_joined_fields(parsing.parse_fields(_lines(spark, data_dir)))


PARSE_FIELDS_SQL = f"""
WITH {_PARSED}
SELECT file_name, line_no, CAST(if(well_formed, len(tokens), 0) AS INTEGER) AS field_count,
       if(well_formed, array_to_string([p[2] FOR p IN tokens], ','), '') AS fields
FROM judged
"""


def drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field values of well-formed lines, before numeric validation."""
    parsed = parsing.parse_fields(_lines(spark, data_dir))
    return _with_joined_fields(parsing.drop_malformed(parsed))


DROP_MALFORMED_SQL = f"{PARSE_FIELDS_SQL} WHERE well_formed"


def typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid lines into typed events with their file name and line number."""
    return parsing.parse_lines(_lines(spark, data_dir))


TYPED_EVENTS_SQL = f"""
WITH {_PARSED}
SELECT file_name, line_no, unix_time, category_id, ip, type FROM parsed
"""


def log_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a log directory into an event table, processing each file once across runs."""
    return (
        LogIngest.in_new_folder(spark).play(LogReplay(_lines(spark, data_dir))).result()
    )


LOG_INGEST_JOB_SQL = (
    f"WITH {_PARSED} SELECT unix_time, category_id, ip, type FROM parsed"
)


def log_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all logs in one batch, flagging events whose IP ever reached the threshold."""
    base_dir = new_folder_path(spark, "backfill")
    with ScratchSpace(spark) as scratch:
        logs.restore_log_files(_lines(spark, data_dir), scratch.path)
        return jobs.backfill(
            spark, scratch.path, f"{base_dir}/registry", f"{base_dir}/tagged"
        ).read()


LOG_BACKFILL_JOB_SQL = f"""
WITH {_PARSED},
bots AS (SELECT ip FROM parsed GROUP BY ip, {sql.floor_to_multiple("line_second", 10)} HAVING count(*) >= 20)
SELECT ip, category_id, unix_time, type, ip IN (FROM bots) AS is_bot FROM parsed
"""


def log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each event as a JSON log line."""
    return parsing.to_json_lines(read_table(spark, data_dir, "ad_events"))


def _json_string_sql(column: str) -> str:
    return rf"""coalesce('"' || array_to_string([
        CASE WHEN c = '' THEN ''
             WHEN unicode(c) IN (8, 9, 10, 12, 13) OR unicode(c) BETWEEN 32 AND 126
                  THEN CAST(to_json(c) AS VARCHAR)[2:-2]
             WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
             ELSE printf('\u%04x\u%04x', 55232 + unicode(c) // 1024, 56320 + unicode(c) % 1024)
        END FOR c IN string_split({column}, '')], '') || '"', 'null')"""


LOG_EXPORT_SQL = f"""
SELECT '{{"unix_time": ' || coalesce(CAST({sql.epoch_seconds("unix_time")} AS VARCHAR), 'null')
    || ', "category_id": ' || coalesce(CAST(category_id AS VARCHAR), 'null')
    || ', "ip": ' || {_json_string_sql("ip")} || ', "type": ' || {_json_string_sql("type")} || '}}' AS value
FROM ad_events
"""


def log_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events as JSON log lines and read them back."""
    events = read_table(spark, data_dir, "ad_events")
    return jobs.export_log(events, new_folder_path(spark, "export")).read()


LOG_EXPORT_JOB_SQL = LOG_EXPORT_SQL


def log_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines rejected by the parser, each with its rejection reason."""
    return jobs.quarantine_rejects(
        _lines(spark, data_dir), new_folder_path(spark, "quarantine")
    ).read()


LOG_REJECT_QUARANTINE_SQL = f"""
WITH {_PARSED}
SELECT file_name, line_no, value,
       CASE WHEN len(tokens) < 4 THEN 'too_few_fields'
            WHEN NOT well_formed THEN 'bad_field'
            WHEN line_second IS NULL THEN 'bad_time'
            WHEN category_id IS NULL THEN 'bad_category' END AS reason
FROM judged WHERE reason IS NOT NULL
"""


def log_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse lines as JSON to show which events the positional parser drops or misparses."""
    return parsing.parse_json_events(_lines(spark, data_dir))


def log_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the field names and orderings in each log file to detect schema drift."""
    return audits.layout_drift(_lines(spark, data_dir))


LOG_LAYOUT_DRIFT_SQL = f"""
WITH {_PARSED}
SELECT file_name, layout, count(*) AS line_count, min(line_no) AS first_line,
       max(line_no) AS last_line, layout = 'unix_time,category_id,ip,type' AS is_standard
FROM (SELECT *, array_to_string([p[1] FOR p IN tokens], ',') AS layout FROM judged)
WHERE well_formed GROUP BY file_name, layout
"""


def log_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which log files are truncated, still open or corrupt."""
    return audits.file_audit(_lines(spark, data_dir))


LOG_FILE_AUDIT_SQL = """
WITH placed AS (
    SELECT *, line_no = min(line_no) OVER file AS is_first,
           line_no = max(line_no) OVER file AS is_last
    FROM log_lines WINDOW file AS (PARTITION BY file_name))
SELECT file_name, count(*) AS line_count,
       bool_or(is_first AND value LIKE '[%') AS opens,
       bool_or(is_last AND value LIKE '%]') AS closes,
       count(*) FILTER (NOT is_last AND value NOT LIKE '%,') AS unseparated,
       count(*) FILTER (value = '') AS empty_lines, opens AND closes AND unseparated = 0 AS intact
FROM placed GROUP BY file_name
"""


def log_topic_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the logs with the topic and return lost or duplicated lines."""
    records = read_table(spark, data_dir, "topic_records")
    return audits.reconcile_with_topic(_lines(spark, data_dir), records)


LOG_TOPIC_RECONCILE_SQL = """
WITH tallied AS (
    SELECT value, logged,
           (SELECT count(DISTINCT (partition_id, record_offset)) FROM topic_records
            WHERE payload = encode(value)) AS delivered
    FROM (SELECT value, count(*) AS logged FROM log_lines GROUP BY value))
SELECT *, if(delivered < logged, 'lost', 'doubled') AS status FROM tallied WHERE logged != delivered
"""
