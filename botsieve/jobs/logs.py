"""Batch jobs for click logs."""

from pyspark.sql import DataFrame, SparkSession

from botsieve import schemas
from botsieve.operators.detection import find_offenders, with_added_time
from botsieve.operators.parsing import parse_lines, find_rejected_lines, to_json_lines
from botsieve.operators.tagging import tag_events
from botsieve.rules import WINDOWED, Rule
from botsieve.sources.folders import ScratchSpace
from botsieve.sources.logs import read_logs
from botsieve.sources.stored import AppendTable, SnapshotTable


def backfill(
    spark: SparkSession,
    log_folder: str,
    registry_path: str,
    tagged_path: str,
    rule: Rule = WINDOWED,
    now: int | None = None,
) -> SnapshotTable:
    """Process a log folder as one batch: write offenders to the registry, then tag every event.

    No watermark or TTL applies. The lines are parsed once, and a rerun overwrites both tables.
    Returns the table of tagged events.
    """
    registry = SnapshotTable(spark, registry_path, schemas.REGISTRY)
    tagged = SnapshotTable(spark, tagged_path, schemas.TAGGED_EVENT)
    with ScratchSpace(spark) as scratch:
        events = scratch.keep(parse_lines(read_logs(spark, log_folder)))
        registry.replace(with_added_time(find_offenders(events, rule), now))
        tagged.replace(tag_events(events, registry.read()))
    return tagged


def export_log(events: DataFrame, path: str) -> SnapshotTable:
    """Write events as JSON Lines text files, overwriting any previous export at ``path``."""
    table = SnapshotTable(events.sparkSession, path, schemas.LINE, file_format="text")
    table.replace(to_json_lines(events))
    return table


def quarantine_rejects(lines: DataFrame, path: str) -> AppendTable:
    """Append lines rejected by the parser to a quarantine table, skipping those already in it."""
    quarantine = AppendTable(
        lines.sparkSession, path, f"{schemas.LOG_LINE}, reason STRING"
    )
    new_rejects = find_rejected_lines(lines).join(
        quarantine.read(), ["file_name", "line_no"], "left_anti"
    )
    latest_batch_id = quarantine.newest()
    quarantine.write(new_rejects, 0 if latest_batch_id is None else latest_batch_id + 1)
    return quarantine
