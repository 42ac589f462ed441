"""Backtest queries that evaluate alternative rule settings and analyze detection errors."""

from pyspark.sql import DataFrame, SparkSession

from botsieve.analysis import backtests, offenders, rates
from botsieve.plans import sql
from botsieve.sources.captures import read_events, read_table


def rule_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IPs whose events the two detectors flag differently."""
    return backtests.rule_disagreement(read_events(spark, data_dir))


RULE_DISAGREEMENT_SQL = f"""
WITH {sql.TIMED_CTE}, {sql.WINDOWED_HITS_CTE}, {sql.RUNNING_HITS_CTE},
flags AS (
    SELECT e.ip, coalesce(e.clock - a.clock <= 600, false) AS windowed,
           coalesce(e.clock - b.clock <= 600, false) AS running
    FROM timed e
    ASOF LEFT JOIN windowed_hits a ON e.ip = a.ip AND e.clock >= a.clock
    ASOF LEFT JOIN running_hits b ON e.ip = b.ip AND e.clock >= b.clock)
SELECT ip, count(*) AS events, count(*) FILTER (windowed AND NOT running) AS windowed_only,
       count(*) FILTER (running AND NOT windowed) AS running_only
FROM flags GROUP BY ip HAVING windowed_only + running_only > 0
"""


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much traffic each window length and threshold would have flagged."""
    return backtests.threshold_backtest(read_events(spark, data_dir))


THRESHOLD_BACKTEST_SQL = f"""
WITH {sql.TIMED_CTE},
settings AS (
    SELECT *, unnest([10, 20, 21, 40, 80]) AS threshold
    FROM (SELECT unnest([5, 10, 30, 60]) AS window_seconds)),
counts AS (
    SELECT ip, size, count(*) AS n, sum(count(*)) OVER (PARTITION BY ip, size) AS events
    FROM (SELECT *, unnest([5, 10, 30, 60]) AS size FROM timed)
    GROUP BY ip, size, {sql.floor_to_multiple("t", "size")}),
addresses AS (
    SELECT window_seconds, threshold, ip, count(n) AS windows, max(events) AS events
    FROM settings LEFT JOIN counts ON size = window_seconds AND n >= threshold GROUP BY ALL)
SELECT window_seconds, threshold, CAST(sum(windows) AS BIGINT) AS offences, count(ip) AS offenders,
       CAST(coalesce(sum(events), 0) AS BIGINT) AS flagged_events
FROM addresses GROUP BY ALL
"""


def expiry_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the TTL affects the number of listings and flagged events."""
    return backtests.expiry_backtest(read_events(spark, data_dir))


EXPIRY_BACKTEST_SQL = f"""
WITH {sql.DETECTED_SECONDS_CTE},
pauses AS (SELECT d - lag(d) OVER (PARTITION BY ip ORDER BY d) AS pause FROM detected),
ages AS (SELECT t - d AS age, type FROM timed e ASOF JOIN detected x ON e.ip = x.ip AND t >= d)
SELECT ttl_seconds,
       (SELECT count(*) FROM pauses WHERE pause IS NULL OR pause > ttl_seconds) AS listings,
       (SELECT count(*) FROM ages WHERE age <= ttl_seconds) AS flagged_events,
       (SELECT count(*) FROM ages WHERE age <= ttl_seconds AND type = 'click') AS flagged_clicks
FROM (SELECT unnest([60, 300, 600, 1800, 3600]) AS ttl_seconds)
"""


def lateness_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events, offences and bots that each allowed lateness setting would have missed."""
    return backtests.lateness_backtest(read_events(spark, data_dir))


LATENESS_BACKTEST_SQL = f"""
WITH {sql.TIMED_CTE}, {sql.WATERMARKED_CTE},
counts AS (
    SELECT delay, ip, count(*) AS n, count(*) FILTER (w + 10 + delay <= newest) AS dropped
    FROM (SELECT *, unnest([0, 10, 20, 60, 300, 3600]) AS delay FROM marked) GROUP BY delay, ip, w),
addresses AS (
    SELECT delay AS delay_seconds, sum(dropped) AS events,
           count(*) FILTER (n >= 20 AND n - dropped < 20) AS offences,
           max(n) >= 20 AND max(n - dropped) < 20 AS escapes
    FROM counts GROUP BY delay, ip)
SELECT delay_seconds, CAST(coalesce(sum(events), 0) AS BIGINT) AS late_events,
       CAST(coalesce(sum(offences), 0) AS BIGINT) AS lost_offences,
       count(*) FILTER (escapes) AS lost_offenders
FROM (SELECT unnest([0, 10, 20, 60, 300, 3600]) AS delay_seconds)
LEFT JOIN addresses USING (delay_seconds) GROUP BY ALL
"""


def watermark_pushers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IPs whose clock skew advanced the watermark and made on-time events count as late."""
    return offenders.clock_skew_impact(read_events(spark, data_dir))


WATERMARK_PUSHERS_SQL = f"""
WITH {sql.TIMED_CTE}, {sql.WATERMARKED_CTE},
holders AS (
    SELECT m.clock, max(ip) AS pusher
    FROM marks m JOIN timed e ON t = newest AND e.clock < m.clock GROUP BY m.clock)
SELECT pusher AS ip, count(*) AS lost_events, {sql.at("min(clock)")} AS first_loss,
       {sql.at("max(clock)")} AS last_loss, max(newest - clock) AS lead_seconds
FROM marked JOIN holders USING (clock) WHERE late AND w + 10 + 20 > clock GROUP BY pusher
"""


def rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the count rule against the labelled IPs at each threshold."""
    labels = read_table(spark, data_dir, "ip_labels")
    return backtests.rule_accuracy(read_events(spark, data_dir), labels)


RULE_ACCURACY_SQL = f"""
WITH {sql.COUNTS_CTE},
peaks AS (
    SELECT bot_label, coalesce(max(n), 0) AS peak
    FROM ip_labels LEFT JOIN counts USING (ip) GROUP BY ip, bot_label)
SELECT threshold,
       count(*) FILTER (bot_label AND peak >= threshold) AS true_pos,
       count(*) FILTER (NOT bot_label AND peak >= threshold) AS false_pos,
       count(*) FILTER (bot_label AND peak < threshold) AS false_neg,
       count(*) FILTER (NOT bot_label AND peak < threshold) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS precision_rate,
       true_pos / nullif(true_pos + false_neg, 0) AS recall_rate
FROM (SELECT CAST(unnest(range(1, 101)) AS INTEGER) AS threshold) LEFT JOIN peaks ON true
GROUP BY threshold
"""


def detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bot's time to first detection and the number of clicks missed before it."""
    return offenders.detection_delay(read_events(spark, data_dir))


DETECTION_DELAY_SQL = f"""
WITH {sql.TIMED_CTE}, {sql.RUNNING_HITS_CTE}
SELECT ip, {sql.at("caught")} AS detected_at, caught - min(clock) AS delay_seconds,
       count(*) FILTER (clock < caught) AS missed_events,
       count(*) FILTER (clock < caught AND type = 'click') AS missed_clicks
FROM timed JOIN (SELECT ip, min(clock) AS caught FROM running_hits GROUP BY ip) USING (ip)
GROUP BY ip, caught
"""


def boundary_evaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IPs that evade detection only because their bursts span a window boundary."""
    return offenders.boundary_evaders(read_events(spark, data_dir))


BOUNDARY_EVADERS_SQL = f"""
WITH {sql.TIMED_CTE},
counted AS (
    SELECT ip, event_time, count(*) OVER (PARTITION BY ip, w) AS aligned,
           count(*) OVER (PARTITION BY ip ORDER BY t RANGE BETWEEN CURRENT ROW AND 9 FOLLOWING)
               AS sliding
    FROM timed)
SELECT ip, max(aligned) AS aligned_peak, max(sliding) AS sliding_peak,
       first(event_time ORDER BY sliding DESC, event_time) AS burst_start
FROM counted GROUP BY ip HAVING sliding_peak >= 20 AND aligned_peak < 20
"""


def adaptive_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a request limit for each hour from that hour's traffic by trimming outliers."""
    return rates.trimmed_limits(rates.rate_histogram(read_events(spark, data_dir)))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of unlabelled IPs on both sides of the threshold."""
    labels = read_table(spark, data_dir, "ip_labels")
    return offenders.review_sample(read_events(spark, data_dir), labels)
