"""Reporting queries on traffic, source IPs and subnets."""

from pyspark.sql import DataFrame, SparkSession

from botsieve.analysis import coordination, networks, offenders, profiles, traffic
from botsieve.plans import sql
from botsieve.sources.captures import read_events, read_registry


def offender_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one ranked row per offending IP, for blocking or investigation."""
    return offenders.offender_summary(read_events(spark, data_dir))


OFFENDER_SUMMARY_SQL = f"""
WITH {sql.COUNTS_CTE}
SELECT ip, max(n) AS requests, {sql.at("first(w ORDER BY n DESC, w)")} AS peak_window,
       count(*) FILTER (n >= 20) AS offences, {sql.at("min(w) FILTER (n >= 20)")} AS first_window,
       {sql.at("max(w) FILTER (n >= 20)")} AS last_window, CAST(sum(n) AS BIGINT) AS events,
       rank() OVER (ORDER BY offences DESC) AS offence_rank
FROM counts GROUP BY ip HAVING requests >= 20
"""


def ip_behaviour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each IP's request rate, clicks, views, distinct categories and inter-event gaps."""
    return profiles.behaviour_profiles(read_events(spark, data_dir))


IP_BEHAVIOUR_PROFILE_SQL = f"""
WITH {sql.TIMED_CTE},
spaced AS (
    SELECT *, t - lag(t) OVER (PARTITION BY ip ORDER BY t) AS gap,
           count(*) OVER (PARTITION BY ip, w) AS n
    FROM timed)
SELECT ip, count(*) AS events, count(*) FILTER (type = 'click') AS click_count,
       count(*) FILTER (type = 'view') AS view_count, count(DISTINCT category_id) AS categories,
       count(DISTINCT w) AS active_windows, max(n) AS peak_requests, min(event_time) AS first_seen,
       max(event_time) AS last_seen, avg(gap) AS gap_mean, stddev_pop(gap) AS gap_stddev
FROM spaced GROUP BY ip
"""


def bot_share_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of bot traffic by hour and category, with subtotals and a grand total."""
    return traffic.bot_share_rollup(read_events(spark, data_dir))


BOT_SHARE_ROLLUP_SQL = f"""
WITH {sql.OFFENDERS_CTE}
SELECT ['hour_category', 'hour', 'category', 'total'][grouping(hour_start, category_id) + 1]
           AS grain,
       hour_start, category_id, count(*) AS events, count(o.ip) AS bot_events,
       count(DISTINCT o.ip) AS bots, bot_events / events AS bot_share
FROM (SELECT *, date_trunc('hour', event_time) AS hour_start FROM timed) e
LEFT JOIN offenders o ON e.ip = o.ip
GROUP BY CUBE (hour_start, category_id) HAVING events > 0
"""


def category_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's daily click-through rate, before and after filtering out bots."""
    events = read_events(spark, data_dir)
    registry = read_registry(spark, data_dir)
    return traffic.category_click_rates(events, registry)


CATEGORY_CLICK_RATES_SQL = f"""
WITH {sql.OFFENDERS_CTE}
SELECT CAST(event_time AS DATE) AS event_date, category_id,
       count(*) FILTER (type = 'click') AS all_clicks, count(*) FILTER (type = 'view') AS all_views,
       count(*) FILTER (type = 'click' AND NOT bot) AS clean_clicks,
       count(*) FILTER (type = 'view' AND NOT bot) AS clean_views,
       all_clicks / nullif(all_views, 0) AS raw_rate,
       clean_clicks / nullif(clean_views, 0) AS clean_rate
FROM (SELECT *, ip IN (SELECT ip FROM offenders UNION SELECT ip FROM bot_registry) AS bot
      FROM timed)
WHERE category_id IS NOT NULL AND type IN ('click', 'view') GROUP BY event_date, category_id
"""


def category_click_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect click spikes per category, whether they come from one IP or many."""
    return traffic.category_click_spikes(read_events(spark, data_dir))


CATEGORY_CLICK_SPIKES_SQL = f"""
WITH {sql.TIMED_CTE},
senders AS (
    SELECT category_id, {sql.floor_to_multiple("t", 600)} AS slot, ip, count(*) AS n
    FROM timed WHERE type = 'click' AND category_id IS NOT NULL GROUP BY ALL)
SELECT category_id, {sql.at("slot")} AS slot_start, CAST(sum(n) AS BIGINT) AS click_count,
       CAST(coalesce(sum(sum(n)) OVER hour_before, 0) AS BIGINT) AS prior_clicks,
       count(*) AS addresses, first(ip ORDER BY n DESC, ip) AS top_ip
FROM senders GROUP BY category_id, slot
WINDOW hour_before AS (
    PARTITION BY category_id ORDER BY slot RANGE BETWEEN 3600 PRECEDING AND 600 PRECEDING)
QUALIFY click_count >= 20 AND 2 * click_count > prior_clicks
"""


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly data quality metrics for incoming events."""
    return traffic.event_quality(read_events(spark, data_dir))


EVENT_QUALITY_REPORT_SQL = f"""
SELECT date_trunc('hour', {sql.to_utc("received_at")}) AS hour_start, count(*) AS events,
       count(*) FILTER (unix_time IS NULL OR category_id IS NULL OR ip IS NULL OR type IS NULL)
           AS incomplete,
       count(*) FILTER (NOT {sql.IS_IPV4}) AS odd_ip,
       count(*) FILTER (type NOT IN ('click', 'view')) AS odd_type,
       count(*) FILTER (unix_time > received_at) AS from_future,
       count(*) FILTER (epoch_us(received_at) - epoch_us(unix_time) > 20000000) AS delayed,
       count(*) - count(DISTINCT (received_at, unix_time, category_id, ip, type)) AS repeats
FROM ad_events GROUP BY hour_start
"""


def subnet_swarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subnets whose combined requests reach the threshold while each IP stays below it."""
    return networks.offending_subnets(read_events(spark, data_dir))


SUBNET_SWARMS_SQL = f"""
WITH {sql.COUNTS_CTE}
SELECT {sql.at("w")} AS window_start, regexp_replace(ip, '[0-9]+$', '0/24') AS subnet,
       CAST(sum(n) AS BIGINT) AS requests, count(*) AS addresses, max(n) AS top_requests
FROM counts WHERE {sql.IS_IPV4} GROUP BY ALL HAVING requests >= 20 AND top_requests < 20
"""


def coordinated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of IPs in the same network that burst in the same windows."""
    return coordination.coordinated_pairs(read_events(spark, data_dir))


COORDINATED_PAIRS_SQL = f"""
WITH {sql.COUNTS_CTE},
bursts AS (
    SELECT ip, w, string_split(ip, '.')[1:2] AS network, count(*) OVER (PARTITION BY ip) AS total
    FROM counts WHERE n >= 20 AND {sql.IS_IPV4})
SELECT a.ip AS ip_a, b.ip AS ip_b, count(*) AS shared_windows,
       count(*) / (a.total + b.total - count(*)) AS overlap
FROM bursts a JOIN bursts b USING (network, w) WHERE a.ip < b.ip
GROUP BY a.ip, b.ip, a.total, b.total HAVING shared_windows >= 3
"""


def bot_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bot rings, the connected components of the graph of coordinated IP pairs."""
    return coordination.bot_rings(read_events(spark, data_dir))


BOT_RINGS_SQL = f"""
WITH RECURSIVE
pairs AS ({COORDINATED_PAIRS_SQL}),
links AS (SELECT ip_a AS ip, ip_b AS other FROM pairs UNION SELECT ip_b, ip_a FROM pairs),
reach AS (FROM links UNION SELECT r.ip, l.other FROM reach r JOIN links l ON r.other = l.ip)
SELECT ip, min(other) AS ring, count(*) AS ring_size FROM reach GROUP BY ip
"""
