"""Queries that train models on the traffic and score each IP."""

from pyspark.sql import DataFrame, SparkSession

from botsieve.models import anomalies, classifier, clusters, paths, suspicion
from botsieve.plans import sql
from botsieve.session import new_folder_path
from botsieve.sources.captures import read_events, read_registry, read_table
from botsieve.sources.replay import TableReplay
from botsieve.streaming.scores import EarlyScoringJob


def bot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a bot classifier on the labelled IPs and score every IP."""
    events = read_events(spark, data_dir)
    labels = read_table(spark, data_dir, "ip_labels")
    return classifier.classify_addresses(
        events, labels, new_folder_path(spark, "classifier")
    )


def stream_early_bot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on each IP's first events, then score each streamed IP when its tenth event arrives."""
    events = read_events(spark, data_dir)
    model_path = new_folder_path(spark, "opening-model")
    classifier.train_opening_model(
        events, read_table(spark, data_dir, "ip_labels"), model_path
    )
    return (
        EarlyScoringJob.in_new_folder(spark, model=model_path)
        .play(TableReplay(events))
        .result()
    )


def behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IPs into six behavioural clusters using unsupervised learning."""
    return clusters.behaviour_clusters(read_events(spark, data_dir))


def address_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each IP relative to the overall traffic."""
    return anomalies.anomaly_scores(read_events(spark, data_dir))


def suspicion_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk scores from listed bots to other IPs through the categories they click."""
    return suspicion.propagate_risk_scores(
        read_events(spark, data_dir), read_registry(spark, data_dir)
    )


SUSPICION_SPREAD_SQL = """
WITH RECURSIVE clicks AS (
    SELECT 0 AS step, ip, category_id, ip IN (SELECT ip FROM bot_registry) AS listed,
           CAST(ip IN (SELECT ip FROM bot_registry) AS DOUBLE) AS score
    FROM ad_events WHERE type = 'click' AND ip IS NOT NULL AND category_id IS NOT NULL
    UNION ALL
    SELECT step + 1, ip, category_id, listed,
           CAST(listed AS DOUBLE) / 2 + avg(risk) OVER (PARTITION BY ip) / 2
    FROM (SELECT *, avg(score) OVER (PARTITION BY category_id) AS risk FROM clicks WHERE step < 10))
SELECT ip, listed, count(*) AS click_count, max(score) AS score
FROM clicks WHERE step = 10 GROUP BY ALL
"""


def category_path_surprise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean surprisal of each IP's category transitions relative to non-offenders."""
    return paths.path_surprisal(read_events(spark, data_dir))


CATEGORY_PATH_SURPRISE_SQL = f"""
WITH {sql.OFFENDERS_CTE},
steps AS (
    SELECT ip, ip IN (SELECT ip FROM offenders) AS offender, category_id AS b,
           lag(category_id) OVER (PARTITION BY ip ORDER BY t, arrival, category_id) AS a
    FROM timed WHERE category_id IS NOT NULL QUALIFY a IS NOT NULL),
chances AS (
    SELECT ip, offender,
           (count(*) FILTER (NOT offender) OVER (PARTITION BY a, b) + 1)
           / (count(*) FILTER (NOT offender) OVER (PARTITION BY a)
              + (SELECT count(DISTINCT category_id) FROM timed)) AS chance
    FROM steps)
SELECT ip, count(*) AS moves, offender, avg(-ln(chance)) AS surprise FROM chances GROUP BY ALL
"""
