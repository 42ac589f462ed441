"""Queries that maintain and inspect the registry."""

from pyspark.sql import DataFrame, SparkSession

from botsieve.analysis import networks
from botsieve.jobs import registry as jobs
from botsieve.operators import changes, detection, hashes, registry
from botsieve.operators.counting import assign_batches
from botsieve.plans import sql
from botsieve.rules import RUNNING, WINDOWED
from botsieve.session import new_folder_path
from botsieve.sources.captures import read_events, read_registry, read_table
from botsieve.sources.replay import TableReplay
from botsieve.sources.stored import SnapshotTable
from botsieve.streaming.registry import RegistryMergeJob

# Registry capture time in epoch seconds, used as the default batch processing time.
CAPTURED_AT = 1741608000


def _create_registry_snapshot(spark: SparkSession, data_dir: str) -> SnapshotTable:
    snapshot = jobs.open_registry(spark, new_folder_path(spark, "registry"))
    snapshot.seed(read_registry(spark, data_dir))
    return snapshot


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registry_changes")


def registry_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the registry as a snapshot table, as the jobs do, and read its current version."""
    return _create_registry_snapshot(spark, data_dir).read()


REGISTRY_SCAN_SQL = "SELECT ip, requests, added_time FROM bot_registry"


def stamp_added_time(
    spark: SparkSession, data_dir: str, now: int = CAPTURED_AT
) -> DataFrame:
    """Build registry entries for offending IPs, processing all events as one batch at ``now``."""
    return detection.with_added_time(
        detection.find_offenders(read_events(spark, data_dir)), now
    )


STAMP_ADDED_TIME_SQL = f"""
WITH {sql.OFFENDERS_CTE}
SELECT ip, requests, CAST({CAPTURED_AT} AS BIGINT) AS added_time FROM offenders
"""


def registry_upsert(
    spark: SparkSession, data_dir: str, now: int = CAPTURED_AT
) -> DataFrame:
    """Return the registry after upserting entries for the offending IPs."""
    bots = stamp_added_time(spark, data_dir, now)
    return registry.upsert_entries(read_registry(spark, data_dir), bots)


REGISTRY_UPSERT_SQL = f"""
{STAMP_ADDED_TIME_SQL} UNION ALL {REGISTRY_SCAN_SQL} ANTI JOIN offenders USING (ip)
"""


def expire_sweep(
    spark: SparkSession, data_dir: str, now: int = CAPTURED_AT
) -> DataFrame:
    """Return the entries that remain expired at ``now`` after upserting the offending IPs."""
    return registry.find_expired_entries(registry_upsert(spark, data_dir, now), now)


EXPIRE_SWEEP_SQL = f"""
WITH {sql.OFFENDERS_CTE}
SELECT ip, requests, added_time, {CAPTURED_AT} - added_time AS age_seconds
FROM bot_registry ANTI JOIN offenders USING (ip) WHERE age_seconds > 600
"""


def expire_on_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries for non-offending IPs that had expired when the IP was last seen."""
    events = read_events(spark, data_dir)
    bots = detection.find_offenders(events, RUNNING)
    non_offender_entries = registry.delete_entries(read_registry(spark, data_dir), bots)
    return registry.find_expired_at_last_seen(
        non_offender_entries, assign_batches(events), RUNNING
    )


EXPIRE_ON_RETURN_SQL = f"""
WITH {sql.COUNTS_CTE}
SELECT ip, requests, added_time, max(clock) - added_time AS age_seconds
FROM bot_registry JOIN timed USING (ip) WHERE ip NOT IN (SELECT ip FROM counts WHERE n > 20)
GROUP BY ip, requests, added_time HAVING age_seconds > 600
"""


def registry_delete(
    spark: SparkSession, data_dir: str, now: int = CAPTURED_AT
) -> DataFrame:
    """Return the registry without the entries that have expired as of ``now``."""
    entries = read_registry(spark, data_dir)
    return registry.delete_entries(entries, registry.find_expired_entries(entries, now))


REGISTRY_DELETE_SQL = f"{REGISTRY_SCAN_SQL} WHERE added_time >= {CAPTURED_AT} - 600"


def registry_upsert_detections(
    spark: SparkSession, data_dir: str, now: int = CAPTURED_AT
) -> DataFrame:
    """Upsert offending IPs into a stored registry and return every entry with its outcome."""
    return jobs.upsert_detections(
        _create_registry_snapshot(spark, data_dir), read_events(spark, data_dir), now
    )


REGISTRY_UPSERT_DETECTIONS_SQL = f"""
WITH {sql.OFFENDERS_CTE}
SELECT ip, coalesce(o.requests, r.requests) AS requests,
       if(o.ip IS NULL, r.added_time, {CAPTURED_AT}) AS added_time,
       CASE WHEN o.ip IS NULL THEN 'kept' WHEN r.ip IS NULL THEN 'inserted' ELSE 'replaced' END
           AS outcome
FROM bot_registry r FULL JOIN offenders o USING (ip)
"""


def registry_expire_sweep(
    spark: SparkSession, data_dir: str, now: int = CAPTURED_AT
) -> DataFrame:
    """Delete and return a stored registry's expired entries, except for IPs detected again."""
    events = read_events(spark, data_dir)
    return jobs.expire_entries(
        _create_registry_snapshot(spark, data_dir), events, now, WINDOWED
    )


REGISTRY_EXPIRE_SWEEP_SQL = EXPIRE_SWEEP_SQL


def registry_expire_on_return(
    spark: SparkSession, data_dir: str, now: int = CAPTURED_AT
) -> DataFrame:
    """Delete and return expired entries for IPs seen again without exceeding the threshold."""
    events = read_events(spark, data_dir)
    return jobs.expire_entries(
        _create_registry_snapshot(spark, data_dir), events, now, RUNNING
    )


REGISTRY_EXPIRE_ON_RETURN_SQL = f"""
WITH {sql.COUNTS_CTE}
SELECT ip, requests, added_time, {CAPTURED_AT} - added_time AS age_seconds FROM bot_registry
WHERE age_seconds > 600 AND ip IN (SELECT ip FROM counts GROUP BY ip HAVING max(n) <= 20)
"""


def registry_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge streamed puts and deletes, including late and duplicate ones, into a stored registry."""
    job = RegistryMergeJob.in_new_folder(spark)
    job.output.seed(read_registry(spark, data_dir))
    return job.play(
        TableReplay(_changes(spark, data_dir), arrival="changed_at")
    ).result()


REGISTRY_APPLY_CHANGES_SQL = f"WITH {sql.UPDATED_REGISTRY_CTE} FROM amended"

_JOURNAL = f"""{sql.CHANGES_CTE},
journal AS (
    FROM changes UNION ALL BY NAME SELECT ip, requests, 'put' AS change_kind FROM bot_registry),
steps AS (
    SELECT *, count(*) FILTER (change_kind = 'put') OVER history AS puts,
           coalesce(lag(change_kind) OVER history = 'put', false) AS was_listed,
           lead(changed) OVER history AS next_changed, lead(change_kind) OVER history AS next_kind
    FROM journal WINDOW history AS (PARTITION BY ip ORDER BY changed NULLS FIRST, change_id))"""


def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history (SCD Type 2) of each entry for point-in-time lookups."""
    return changes.version_history(
        read_registry(spark, data_dir), _changes(spark, data_dir)
    )


REGISTRY_HISTORY_SQL = f"""
WITH {_JOURNAL}
SELECT ip, puts AS version_no, requests, changed AS valid_from, next_changed AS valid_to,
       next_kind AS ended_by
FROM steps WHERE change_kind = 'put'
"""


def registry_size_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry size and counts of added, refreshed and removed entries per minute."""
    return changes.size_timeline(
        read_registry(spark, data_dir), _changes(spark, data_dir)
    )


REGISTRY_SIZE_TIMELINE_SQL = f"""
WITH {_JOURNAL},
minutes AS (
    SELECT date_trunc('minute', changed) AS minute_start,
           count(*) FILTER (change_kind = 'put' AND NOT was_listed) AS added,
           count(*) FILTER (change_kind = 'put' AND was_listed) AS refreshed,
           count(*) FILTER (change_kind = 'del' AND was_listed) AS removed
    FROM steps WHERE changed IS NOT NULL GROUP BY ALL)
SELECT *, CAST((SELECT count(*) FROM bot_registry)
               + sum(added - removed) OVER (ORDER BY minute_start) AS BIGINT) AS listed
FROM minutes
"""

_HASH_ENTRIES = """fields AS (
    SELECT *, CASE WHEN regexp_full_match(field_value, '[0-9]{1,18}')
                   THEN TRY_CAST(field_value AS BIGINT) END AS number
    FROM registry_hashes WHERE hash_key LIKE 'bots:%' OR hash_key LIKE 'dbots:%'),
entries AS (
    SELECT split_part(hash_key, ':', 1) AS origin, hash_key[strpos(hash_key, ':') + 1:] AS ip,
           max(number) FILTER (field_name = if(hash_key LIKE 'bots:%', 'count', 'requests'))
               AS requests,
           max(number) FILTER (field_name = 'added_time') AS added_time
    FROM fields GROUP BY hash_key)"""


def registry_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a key-value dump with mixed schemas into a single typed registry."""
    dump = read_table(spark, data_dir, "registry_hashes")
    base_dir = new_folder_path(spark, "import")
    return jobs.import_hashes(
        dump, f"{base_dir}/registry", f"{base_dir}/quarantine"
    ).read()


REGISTRY_IMPORT_SQL = f"""
WITH {_HASH_ENTRIES}
SELECT ip, requests, added_time, origin FROM entries WHERE added_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY added_time DESC, origin = 'dbots' DESC) = 1
"""


def registry_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the entries that the two detectors wrote to the key-value store."""
    dump = read_table(spark, data_dir, "registry_hashes")
    return hashes.compare_origins(hashes.parse_hash_entries(dump))


REGISTRY_COMPARE_SQL = f"""
WITH {_HASH_ENTRIES}
SELECT ip, w.added_time AS windowed_time, r.added_time AS running_time,
       CASE WHEN r.origin IS NULL THEN 'windowed_only' WHEN w.origin IS NULL THEN 'running_only'
            WHEN w.added_time = r.added_time THEN 'agree' ELSE 'differ' END AS status
FROM (FROM entries WHERE origin = 'bots') w
FULL JOIN (FROM entries WHERE origin = 'dbots') r USING (ip)
"""


def registry_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the registry in the key-value store's hash format."""
    return jobs.export_hashes(
        read_registry(spark, data_dir), new_folder_path(spark, "hashes")
    ).read()


REGISTRY_EXPORT_SQL = """
SELECT 'dbots:' || ip AS hash_key, field_name, CAST(number AS VARCHAR) AS field_value
FROM (UNPIVOT bot_registry ON requests, added_time INTO NAME field_name VALUE number)
"""


def blocklist_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the listed IPs into the fewest CIDR blocks that cover no other addresses."""
    return networks.blocklist_ranges(read_registry(spark, data_dir))


BLOCKLIST_RANGES_SQL = f"""
WITH numbered AS (
    SELECT list_reduce(TRY_CAST(string_split(ip, '.') AS BIGINT[]), lambda a, b: a * 256 + b) AS n,
           added_time, unnest(range(33)) AS bits
    FROM bot_registry WHERE {sql.IS_IPV4}),
filled AS (
    SELECT bits, n >> bits << bits AS s, count(*) AS addresses, max(added_time) AS latest_added
    FROM numbered GROUP BY ALL HAVING addresses = CAST(1 AS BIGINT) << bits)
SELECT printf('%d.%d.%d.%d/%d', s >> 24, (s >> 16) % 256, (s >> 8) % 256, s % 256, 32 - bits)
           AS cidr,
       addresses, latest_added
FROM filled block
ANTI JOIN filled wider
    ON wider.bits = block.bits + 1 AND wider.s = block.s >> (block.bits + 1) << (block.bits + 1)
"""
