import random
from collections import Counter, defaultdict
from statistics import median

import numpy as np
import pytest

from botsieve import schemas
from botsieve.models import classifier, clusters, features
from botsieve.plans import models
from botsieve.sources.captures import read_events, read_table
from botsieve.sources.replay import TableReplay
from botsieve.streaming.scores import EarlyScoringJob
from tests import brute_force
from tests.traffic import (
    Event,
    ManualStream,
    assert_rows,
    burst,
    frame,
    odd_events,
    collect_rows,
)


def read_labels(spark, data_dir):
    return read_table(spark, data_dir, "ip_labels")


def area_under_curve(scores_df, labels_df) -> float:
    labelled_scores = collect_rows(
        scores_df.join(labels_df, "ip").select("bot_label", "score")
    )
    bot_scores, human_scores = (
        [score for label, score in labelled_scores if label is is_bot]
        for is_bot in (True, False)
    )
    assert min(len(bot_scores), len(human_scores)) >= 30
    return brute_force.area_under_curve(bot_scores, human_scores)


def collect_scores(scores_df) -> dict[str, float]:
    return dict(collect_rows(scores_df.select("ip", "score")))


def event_counts() -> Counter:
    return Counter(event.ip for event in brute_force.filter_countable(odd_events()))


def test_classifier_achieves_and_reports_high_holdout_auc(spark, medium_dir, tmp_path):
    labels_df = read_labels(spark, medium_dir)
    result_df = classifier.classify_addresses(
        read_events(spark, medium_dir), labels_df, str(tmp_path)
    )
    auc = area_under_curve(result_df, labels_df.filter("holdout"))
    assert auc >= 0.9
    assert spark.read.json(f"{tmp_path}/quality").first().auc == pytest.approx(auc)


def test_classifier_scores_edge_case_ips_and_ignores_holdout_labels(
    spark, odd_dir, tmp_path
):
    result_df = models.bot_classifier(spark, odd_dir)
    valid_df = result_df.filter("score BETWEEN 0 AND 1 AND is_bot = (score >= 0.5)")
    assert_rows(valid_df.select("ip", "events"), event_counts().items())
    labels_df = read_labels(spark, odd_dir)
    flipped_df = labels_df.selectExpr(
        "ip", "bot_label != holdout AS bot_label", "holdout"
    )
    rescored_df = classifier.classify_addresses(
        read_events(spark, odd_dir), flipped_df, str(tmp_path)
    )
    assert collect_scores(rescored_df) == pytest.approx(
        collect_scores(result_df), abs=1e-9
    )


@pytest.mark.parametrize(("verdict", "score"), [(None, 0.0), (False, 0.0), (True, 1.0)])
def test_score_is_constant_without_both_label_classes(spark, tmp_path, verdict, score):
    events_df = frame(
        spark, burst("a", 3, 0) + burst("b", 30, 0), schemas.RECEIVED_EVENT
    )
    labels_df = frame(spark, [("a", verdict, False)], schemas.LABEL)
    result_df = classifier.classify_addresses(events_df, labels_df, str(tmp_path))
    assert collect_scores(result_df) == {"a": score, "b": score}


def test_early_scores_achieve_high_holdout_auc(spark, medium_dir):
    result_df = models.stream_early_bot_scores(spark, medium_dir)
    assert (
        area_under_curve(result_df, read_labels(spark, medium_dir).filter("holdout"))
        >= 0.85
    )


def test_early_score_depends_only_on_first_ten_events(spark, odd_dir, tmp_path):
    events_df = read_events(spark, odd_dir)
    model_path = f"{tmp_path}/model"
    classifier.train_opening_model(events_df, read_labels(spark, odd_dir), model_path)
    first_events_by_ip = defaultdict(list)
    for event in sorted(
        brute_force.filter_countable(odd_events()),
        key=lambda e: [(v is not None, v) for v in (*e[:3], e.type)],
    ):
        if len(first_events_by_ip[event.ip]) < 10:
            first_events_by_ip[event.ip].append(
                event._replace(ip=f"renamed-{event.ip}")
            )

    def score_events(df, num_batches):
        job = EarlyScoringJob.in_new_folder(spark, model=model_path)
        return job.play(TableReplay(df, deliveries=num_batches)).result()

    result_df = score_events(events_df, 14).filter("score BETWEEN 0 AND 1")
    tenth_event_times = [
        (ip, events[9].received_at)
        for ip, events in first_events_by_ip.items()
        if len(events) == 10
    ]
    assert_rows(result_df.select("ip", "scored_at"), tenth_event_times)
    first_events = [event for events in first_events_by_ip.values() for event in events]
    first_events_df = frame(spark, first_events, schemas.RECEIVED_EVENT)
    expected_scores = {
        f"renamed-{ip}": score for ip, score in collect_scores(result_df).items()
    }
    assert collect_scores(score_events(first_events_df, 1)) == expected_scores


def test_early_scoring_keys_state_by_ip_bucket(spark, odd_dir, tmp_path):
    events_df = read_events(spark, odd_dir)
    model_path = f"{tmp_path}/model"
    classifier.train_opening_model(events_df, read_labels(spark, odd_dir), model_path)
    job = EarlyScoringJob.in_new_folder(spark, model=model_path, buckets=2)
    source = ManualStream(spark, tmp_path, schemas.RECEIVED_EVENT)
    median_arrival = median(event.received_at for event in odd_events())
    for is_early in (True, False):
        batch = [
            e for e in odd_events() if (e.received_at < median_arrival) == is_early
        ]
        query = job.start(source.deliver(batch), every_seconds=None)
        query.awaitTermination()
        assert 0 < query.lastProgress.stateOperators[0].numRowsUpdated <= 2
    features_df = features.opening_features(features.opening_events(events_df, 10), 10)
    expected_df = classifier.Classifier(
        model_path, list(features.OPENING_FEATURES)
    ).score(features_df)
    assert_rows(
        job.result(), collect_rows(expected_df.select("ip", "completed_at", "score"))
    )


def test_anomaly_scores_rank_bots_above_humans(spark, medium_dir):
    result_df = models.address_anomaly_scores(spark, medium_dir)
    assert area_under_curve(result_df, read_labels(spark, medium_dir)) >= 0.8


def test_edge_case_ips_get_finite_anomaly_scores_and_correct_ranks(spark, odd_dir):
    rows = collect_rows(models.address_anomaly_scores(spark, odd_dir))
    assert sorted(row[:2] for row in rows) == sorted(event_counts().items())
    for _, _, score, rank in rows:
        assert np.isfinite(score)
        assert rank == 1 + sum(other[2] > score for other in rows)


def squared_distances(points, centroids):
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def best_kmeans_cost(points) -> float:
    rng = random.Random(0)
    unique_points = list(np.unique(points, axis=0))
    costs = []
    for _ in range(100):
        centroids = np.array(rng.sample(unique_points, 6))
        for _ in range(40):
            assignments = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[assignments == k].mean(axis=0) for k in np.unique(assignments)]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir", "medium_dir"])
def test_clustering_cost_is_close_to_best_kmeans_restart(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = collect_rows(models.behaviour_clusters(spark, data_dir))
    events = brute_force.filter_countable(
        Event(*row) for row in collect_rows(read_events(spark, data_dir))
    )
    peaks = brute_force.max_requests_per_ip(events)
    events_by_ip = defaultdict(list)
    for event in events:
        events_by_ip[event.ip].append(event)
    assert sorted(row[0] for row in rows) == sorted(events_by_ip)
    for ip, count, peak, categories, click_share, _ in rows:
        assert (count, peak) == (len(events_by_ip[ip]), peaks[ip])
        assert categories == len(
            {event.category_id for event in events_by_ip[ip]} - {None}
        )
        assert (
            click_share
            == sum(event.type == "click" for event in events_by_ip[ip]) / count
        )

    points = np.array([[*np.log1p(row[1:4]), row[4]] for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assignments = np.array([row[5] for row in rows])
    assert set(assignments) == set(range(6))
    centroids = np.array([points[assignments == k].mean(axis=0) for k in range(6)])
    distances = squared_distances(points, centroids)
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.97
    cost = distances[np.arange(len(points)), assignments].sum()
    assert cost <= 1.2 * best_kmeans_cost(points)


@pytest.mark.parametrize("distinct", [0, 1, 3, 6])
def test_few_distinct_points_each_get_a_cluster(spark, distinct):
    events = [
        e for n in range(5 * distinct) for e in burst(str(n), 1 + n % distinct, 0)
    ]
    result_df = clusters.behaviour_clusters(
        frame(spark, events, schemas.RECEIVED_EVENT)
    )
    assignments = collect_rows(result_df.select("cluster_id", "events").distinct())
    assert sorted(cluster for cluster, _ in assignments) == list(range(distinct))
