"""The bot registry: one ``(ip, requests, added_time)`` entry per listed IP.

Upsert a batch's detections before expiring entries, so that a repeat detection resets an IP's TTL.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.rules import WINDOWED, Rule

REGISTRY_COLUMNS = ["ip", "requests", "added_time"]


def upsert_entries(registry: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert entries by IP. A new entry replaces the existing one even if its values are smaller."""
    return delete_entries(registry, updates).unionByName(
        updates.select(*REGISTRY_COLUMNS)
    )


def delete_entries(registry: DataFrame, deletes: DataFrame) -> DataFrame:
    """Return the registry without the IPs in ``deletes``."""
    return registry.join(deletes.select("ip"), "ip", "left_anti")


def classify_upserts(registry: DataFrame, updates: DataFrame) -> DataFrame:
    """Return ``(ip, outcome)``, classifying each upsert as ``inserted`` or ``replaced``."""
    existing = registry.select("ip", F.lit("replaced").alias("outcome"))
    return (
        updates.select("ip")
        .join(existing, "ip", "left")
        .fillna({"outcome": "inserted"})
    )


def with_age_at(registry: DataFrame, now: int, rule: Rule = WINDOWED) -> DataFrame:
    """Add each entry's ``age_seconds`` and ``expired`` flag as of ``now``."""
    return _with_age(registry, F.lit(now).cast("bigint"), rule)


def with_age_at_last_seen(
    registry: DataFrame, visits: DataFrame, rule: Rule = WINDOWED
) -> DataFrame:
    """Like :func:`with_age_at`, but evaluate each entry as of the time its IP was last seen.

    ``visits`` holds ``(ip, clock)`` rows and may contain duplicates. An IP with no visits has a
    null age and does not expire.
    """
    last_seen = visits.groupBy("ip").agg(F.max("clock").alias("clock"))
    return _with_age(registry.join(last_seen, "ip", "left"), F.col("clock"), rule)


def _with_age(entries: DataFrame, now: Column, rule: Rule) -> DataFrame:
    is_expired = F.coalesce(F.col("added_time") < now - rule.ttl_seconds, F.lit(False))
    age = F.try_subtract(now, "added_time")
    return entries.select(
        *REGISTRY_COLUMNS, age.alias("age_seconds"), is_expired.alias("expired")
    )


def find_expired_entries(
    registry: DataFrame, now: int, rule: Rule = WINDOWED
) -> DataFrame:
    """Return the entries older than the rule's TTL at ``now``, with their ``age_seconds``."""
    return with_age_at(registry, now, rule).filter("expired").drop("expired")


def find_expired_at_last_seen(
    registry: DataFrame, visits: DataFrame, rule: Rule = WINDOWED
) -> DataFrame:
    """Return the entries that had expired when their IP was last seen, with their ``age_seconds``."""
    return (
        with_age_at_last_seen(registry, visits, rule).filter("expired").drop("expired")
    )
