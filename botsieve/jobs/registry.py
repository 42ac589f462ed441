"""Batch maintenance of a stored registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve import schemas
from botsieve.operators import hashes
from botsieve.operators.counting import countable_events
from botsieve.operators.detection import find_offenders, with_added_time
from botsieve.operators.registry import (
    find_expired_at_last_seen,
    find_expired_entries,
    delete_entries,
    upsert_entries,
    classify_upserts,
)
from botsieve.rules import WINDOWED, Expiry, Rule
from botsieve.session import materialize
from botsieve.sources.folders import ScratchSpace
from botsieve.sources.stored import SnapshotTable


def open_registry(spark: SparkSession, path: str) -> SnapshotTable:
    """Open the registry at ``path``. It is safe to read while a job updates it."""
    return SnapshotTable(spark, path, schemas.REGISTRY)


def upsert_detections(
    registry: SnapshotTable, events: DataFrame, now: int, rule: Rule = WINDOWED
) -> DataFrame:
    """Upsert the offenders in ``events`` into the registry at processing time ``now``.

    Returns every resulting entry with its ``outcome``: ``inserted``, ``replaced`` or ``kept``.
    """
    existing = registry.read()
    bots = materialize(with_added_time(find_offenders(events, rule), now))
    registry.replace(upsert_entries(existing, bots))
    entries = registry.read().join(classify_upserts(existing, bots), "ip", "left")
    return entries.fillna({"outcome": "kept"})


def expire_entries(
    registry: SnapshotTable, events: DataFrame, now: int, rule: Rule = WINDOWED
) -> DataFrame:
    """Delete entries expired under ``rule`` as of ``now``, excluding the offenders in ``events``.

    Returns the deleted entries with their ``age_seconds``.
    """
    existing = registry.read()
    candidates = delete_entries(existing, find_offenders(events, rule))
    if rule.expiry == Expiry.SWEEP:
        expired = find_expired_entries(candidates, now, rule)
    else:
        seen_ips = countable_events(events).select(
            "ip", F.lit(now).cast("bigint").alias("clock")
        )
        expired = find_expired_at_last_seen(candidates, seen_ips, rule)
    expired = materialize(expired)
    registry.replace(delete_entries(existing, expired))
    return expired


def import_hashes(
    dump: DataFrame, registry_path: str, quarantine_path: str
) -> SnapshotTable:
    """Import a key-value dump into a typed registry, quarantining hashes with no valid timestamp.

    Each entry also has an ``origin`` column, which :func:`open_registry` ignores.
    """
    spark = dump.sparkSession
    registry = SnapshotTable(spark, registry_path, f"{schemas.REGISTRY}, origin STRING")
    quarantine = SnapshotTable(spark, quarantine_path, schemas.REGISTRY_HASH)
    with ScratchSpace(spark) as scratch:
        entries = scratch.keep(hashes.parse_hash_entries(dump))
        registry.replace(hashes.get_latest_entries(entries))
        quarantine.replace(hashes.find_invalid_hashes(dump, entries))
    return registry


def export_hashes(
    registry: DataFrame, path: str, origin: str = hashes.RUNNING_ORIGIN
) -> SnapshotTable:
    """Write a registry in the key-value store's format, overwriting any previous export."""
    table = SnapshotTable(registry.sparkSession, path, schemas.REGISTRY_HASH)
    table.replace(hashes.to_hashes(registry, origin))
    return table
