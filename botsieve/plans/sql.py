"""Fragments from which the SQL statements of the queries are put together."""


def floor_to_multiple(seconds: str, length: int | str) -> str:
    """``seconds`` taken down to a multiple of ``length``, below zero too."""
    return f"({seconds} - (({seconds} % {length}) + {length}) % {length})"


def epoch_seconds(timestamp: str) -> str:
    """The whole epoch seconds of a timestamp."""
    return f"({floor_to_multiple(f'epoch_us({timestamp})', 1_000_000)} // 1000000)"


def at(seconds: str) -> str:
    """Epoch seconds as a UTC timestamp without a zone."""
    return f"make_timestamp(CAST({seconds} AS BIGINT) * 1000000)"


def to_utc(timestamp: str) -> str:
    """A stored instant as a UTC timestamp without a zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def timed_cte(source: str, carried: str = "") -> str:
    """The table ``timed``: countable events with second ``t``, window ``w`` and ``clock``."""
    return f"""timed AS (
    SELECT {carried}{to_utc("received_at")} AS arrival, {to_utc("unix_time")} AS event_time,
           category_id, ip, type,
           {epoch_seconds("unix_time")} AS t, {floor_to_multiple("t", 10)} AS w,
           {floor_to_multiple(epoch_seconds("received_at"), 5)} + 5 AS clock
    FROM {source} WHERE ip IS NOT NULL AND unix_time IS NOT NULL)"""


def parsed_ctes(lines: str) -> str:
    """The tables ``judged``, every line with its tokens and numbers, and ``parsed``, the events."""
    return rf"""tokenised AS (
    SELECT *, list_transform(
        string_split(rtrim(regexp_replace(value, '[\[\]{{}}" ]', '', 'g'), ','), ','),
        lambda token: string_split(rtrim(token, ':'), ':')) AS tokens
    FROM {lines}),
judged AS (
    SELECT *,
           len(tokens) >= 4 AND len(list_filter(tokens, lambda p: len(p) != 2)) = 0 AS well_formed,
           CASE WHEN regexp_full_match(tokens[1][2], '[+-]?[0-9]+')
                 AND TRY_CAST(tokens[1][2] AS BIGINT) BETWEEN -62135596800 AND 253402300799
                THEN TRY_CAST(tokens[1][2] AS BIGINT) END AS line_second,
           CASE WHEN regexp_full_match(tokens[2][2], '[+-]?[0-9]+')
                THEN TRY_CAST(tokens[2][2] AS INTEGER) END AS category_id
    FROM tokenised),
parsed AS (
    SELECT *, {at("line_second")} AS unix_time, tokens[3][2] AS ip, tokens[4][2] AS type
    FROM judged WHERE well_formed AND line_second IS NOT NULL AND category_id IS NOT NULL)"""


TIMED_CTE = timed_cte("ad_events")

# DuckDB replaces bad bytes by "?", so this agrees only while they occur in rejected payloads.
DECODED_CTE = """decoded AS (
    SELECT partition_id, record_offset, received_at, decode(payload, 'replace') AS value
    FROM topic_records)"""

COUNTS_CTE = f"""{TIMED_CTE},
counts AS (SELECT ip, w, count(*) AS n FROM timed GROUP BY ip, w)"""

OFFENDERS_CTE = f"""{COUNTS_CTE},
offenders AS (SELECT ip, max(n) AS requests FROM counts WHERE n >= 20 GROUP BY ip)"""

WATERMARKED_CTE = """marks AS (
    SELECT clock, max(max(t)) OVER earlier AS newest FROM timed GROUP BY clock
    WINDOW earlier AS (ORDER BY clock ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
marked AS (
    SELECT *, coalesce(w + 10 + 20 <= newest, false) AS late FROM timed JOIN marks USING (clock))"""


def updates(source: str, name: str = "updates") -> str:
    """A table with what each batch ``added`` to a count of ``source``, and the count ``n`` then."""
    return f"""{name} AS (
    SELECT ip, w, clock, count(*) AS added,
           CAST(sum(count(*)) OVER (PARTITION BY ip, w ORDER BY clock) AS BIGINT) AS n
    FROM {source} GROUP BY ip, w, clock)"""


def numbered_events_sql(order: str, condition: str = "true") -> str:
    """A statement that numbers the events of each address and window in the given order."""
    return f"""
WITH {TIMED_CTE}, {WATERMARKED_CTE}
SELECT {at("w")} AS time_from, {at("w + 9")} AS time_to, event_time AS unix_time, category_id, ip,
       type, row_number() OVER (PARTITION BY ip, w ORDER BY {order}) AS running_count
FROM marked WHERE {condition}
"""


EVENT_ORDER = "t, category_id NULLS FIRST, type NULLS FIRST"
ARRIVAL_ORDER = f"arrival, {EVENT_ORDER}"

WINDOWED_HITS_CTE = f"""{WATERMARKED_CTE},
{updates("marked WHERE NOT late", "timely_updates")},
windowed_hits AS (SELECT ip, clock, max(n) AS n FROM timely_updates WHERE n >= 20 GROUP BY ALL)"""

RUNNING_HITS_CTE = f"""{updates("timed")},
running_hits AS (SELECT ip, clock, max(n) AS n FROM updates WHERE n > 20 GROUP BY ALL)"""

DETECTED_SECONDS_CTE = f"""{TIMED_CTE},
detected AS (
    SELECT DISTINCT ip, t AS d FROM timed
    QUALIFY count(*) OVER (PARTITION BY ip, w ORDER BY t) >= 20)"""

CHANGES_CTE = f"""changes AS (
    SELECT DISTINCT change_id, {to_utc("changed_at")} AS changed, change_kind, ip, requests
    FROM registry_changes WHERE ip IS NOT NULL AND change_kind IN ('put', 'del'))"""

UPDATED_REGISTRY_CTE = f"""{CHANGES_CTE},
amended AS (
    SELECT ip, requests, {epoch_seconds("changed")} AS added_time FROM changes
    QUALIFY row_number() OVER (PARTITION BY ip ORDER BY changed DESC, change_id DESC) = 1
        AND change_kind = 'put'
    UNION ALL
    SELECT ip, requests, added_time FROM bot_registry ANTI JOIN changes USING (ip))"""

IS_IPV4 = r"""(regexp_full_match(ip, '((0|[1-9][0-9]{0,2})\.){3}(0|[1-9][0-9]{0,2})')
    AND list_max(TRY_CAST(string_split(ip, '.') AS INTEGER[])) <= 255)"""
