"""The registry's key-value store layout: one row per field of a hash keyed by ``origin:ip``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.operators.joins import lookup_join

# Key prefixes and count field names for the windowed and running detectors.
WINDOWED_ORIGIN = "bots"
RUNNING_ORIGIN = "dbots"
ORIGINS = {"windowed": WINDOWED_ORIGIN, "running": RUNNING_ORIGIN}
COUNT_FIELDS = {WINDOWED_ORIGIN: "count", RUNNING_ORIGIN: "requests"}

_NUMBER_PATTERN = r"\A[0-9]{1,18}\z"


def _parse_numeric_field(field_name: Column | str) -> Column:
    """Extract a hash field as a bigint, or null if it is missing or not plain digits."""
    is_valid = (F.col("field_name") == field_name) & F.col("field_value").rlike(
        _NUMBER_PATTERN
    )
    return F.max(F.when(is_valid, F.col("field_value").try_cast("bigint")))


def parse_hash_entries(hashes: DataFrame) -> DataFrame:
    """Parse both detectors' hashes into ``(hash_key, origin, ip, requests, added_time)``."""
    key = F.col("hash_key")
    origin = F.substring_index(key, ":", 1)
    count_field = F.map_from_arrays(
        F.lit([*COUNT_FIELDS]), F.lit([*COUNT_FIELDS.values()])
    )
    return (
        hashes.filter(
            key.startswith(f"{WINDOWED_ORIGIN}:") | key.startswith(f"{RUNNING_ORIGIN}:")
        )
        .groupBy("hash_key")
        .agg(
            _parse_numeric_field(count_field[origin]).alias("requests"),
            _parse_numeric_field("added_time").alias("added_time"),
        )
        .withColumns({"origin": origin, "ip": F.substr(key, F.length(origin) + 2)})
    )


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest valid entry per IP, breaking ties in favour of the running detector."""
    is_running = (F.col("origin") == RUNNING_ORIGIN).alias("is_running")
    return (
        entries.filter("added_time IS NOT NULL")
        .groupBy("ip")
        .agg(
            F.max(F.struct("added_time", is_running, "origin", "requests")).alias(
                "entry"
            )
        )
        .select("ip", "entry.requests", "entry.added_time", "entry.origin")
    )


def find_invalid_hashes(hashes: DataFrame, entries: DataFrame) -> DataFrame:
    """Return all fields of the detector hashes that lack a valid ``added_time``."""
    invalid_keys = entries.filter("added_time IS NULL").select("hash_key")
    return lookup_join(hashes, invalid_keys, ["hash_key"], "left_semi")


def compare_origins(entries: DataFrame) -> DataFrame:
    """Return each detector's listing time per IP and whether the two agree."""

    def has_origin(origin: str) -> Column:
        return F.col("origin") == origin

    def get_added_time(origin: str) -> Column:
        return F.max(F.when(has_origin(origin), F.col("added_time")))

    status = (
        F.when(F.every(has_origin(WINDOWED_ORIGIN)), "windowed_only")
        .when(F.every(has_origin(RUNNING_ORIGIN)), "running_only")
        .when(
            get_added_time(WINDOWED_ORIGIN) == get_added_time(RUNNING_ORIGIN), "agree"
        )
        .otherwise("differ")
    )
    return entries.groupBy("ip").agg(
        get_added_time(WINDOWED_ORIGIN).alias("windowed_time"),
        get_added_time(RUNNING_ORIGIN).alias("running_time"),
        status.alias("status"),
    )


def to_hashes(registry: DataFrame, origin: str = RUNNING_ORIGIN) -> DataFrame:
    """Convert the registry to one detector's hash layout, omitting null fields."""
    entries = registry.select(
        F.concat(F.lit(f"{origin}:"), "ip").alias("hash_key"),
        F.col("requests").cast("string").alias(COUNT_FIELDS[origin]),
        F.col("added_time").cast("string"),
    )
    fields = entries.unpivot("hash_key", None, "field_name", "field_value")
    return fields.filter("field_value IS NOT NULL")
