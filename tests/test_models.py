"""Test that the models beat simple baselines on held-out data and are free of label leakage."""

import random

import numpy as np
import pandas as pd
import pytest

from kithlens.models import queries
from kithlens.models.anomalies import unusual_visitors
from kithlens.models.country import infer_country
from kithlens.models.forecast import forecast_page_traffic
from kithlens.models.hidden_friends import predict_friendship_from_visits
from kithlens.models.lost_interest import (
    predict_lost_interest,
    score_lost_interest,
    train_lost_interest,
)
from kithlens.sources.dataset import Dataset
from tests import plain_graphs
from tests.networks import make_access_log_df, make_friendships_df, make_profiles_df
from tests.support import query_duckdb, to_multiset, collect_multiset

pytestmark = pytest.mark.slow


@pytest.fixture
def data(spark, medium_dataset):
    return Dataset(spark, medium_dataset)


def area_under_curve(labels, scores):
    labels = np.asarray(labels, dtype=bool)
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (
        pd.Series(np.asarray(scores)).rank()[labels].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)


def assert_good_classifier(labels, probabilities, baseline_scores):
    labels = np.array(labels, dtype=float)
    probabilities = np.array(probabilities)
    assert ((0 <= probabilities) & (probabilities <= 1)).all()
    assert (
        area_under_curve(labels, probabilities)
        >= area_under_curve(labels, baseline_scores) - 0.02
    )
    assert ((probabilities - labels) ** 2).mean() < labels.var()


def test_lost_interest(data, tmp_path):
    sql = """SELECT by_who, max(access_time) <= 568000, -max(access_time) FILTER (access_time <= 568000) AS idle
             FROM access_log WHERE by_who % 5 = 0 GROUP BY 1 HAVING idle IS NOT NULL ORDER BY 1"""
    person_ids, labels, idle_scores = zip(*query_duckdb(data.folder, sql))
    rows = sorted(
        predict_lost_interest(
            data.access_log, data.friendships, str(tmp_path / "a")
        ).collect()
    )
    assert [row[:2] for row in rows] == list(zip(person_ids, labels))
    assert_good_classifier(labels, [row.probability for row in rows], idle_scores)

    masked_log = data.access_log.where("by_who % 5 != 0 OR access_time <= 568000")
    masked_rows = sorted(
        predict_lost_interest(
            masked_log, data.friendships, str(tmp_path / "b")
        ).collect()
    )
    assert [row.probability for row in masked_rows] == pytest.approx(
        [row.probability for row in rows], abs=1e-7
    )

    rescored = dict(
        score_lost_interest(
            data.access_log, data.friendships, str(tmp_path / "a"), now=568000
        ).collect()
    )
    assert all(rescored[row.person_id] == row.probability for row in rows)


def test_risk_backtest_has_no_lookahead_bias(spark, data, tmp_path):
    sql = """SELECT by_who, greatest(max(access_time), 0), -max(access_time) FILTER (access_time <= 568000)
             FROM access_log WHERE by_who IS NOT NULL AND access_time <= 1000000 GROUP BY 1 ORDER BY 1"""

    def compute_risks(log, times_df, name):
        risk_df = train_lost_interest(
            log, data.friendships, times_df, f"{tmp_path}/{name}", f"{tmp_path}/list"
        )
        return sorted(risk_df.collect())

    expected = query_duckdb(data.folder, sql)
    rows = compute_risks(data.access_log, data.friendship_times, "a")
    assert [(*row[:2], row.past_risk is None) for row in rows] == [
        (*row[:2], row[2] is None) for row in expected
    ]
    holdout = [
        (row, idle)
        for row, (person, _, idle) in zip(rows, expected)
        if person % 5 == 0 and idle is not None
    ]
    assert_good_classifier(
        *zip(*((row.last_time <= 568000, row.past_risk, idle) for row, idle in holdout))
    )
    assert (
        pd.DataFrame([(row.risk, row.last_time) for row in rows]).rank().corr()[0][1]
        < -0.5
    )

    masked_log = data.access_log.where("by_who % 5 != 0 OR access_time <= 568000")
    masked_rows = compute_risks(
        masked_log, data.friendship_times.where("declared_time <= 568000"), "b"
    )
    risks, masked_risks = (
        {row.person_id: row.past_risk for row in run if row.past_risk}
        for run in (rows, masked_rows)
    )
    assert len(masked_rows) < len(rows) and masked_risks == pytest.approx(
        risks, abs=1e-7
    )


def test_classifier_handles_single_class_labels(spark, tmp_path):
    log = make_access_log_df(
        spark,
        [(person, None, -(2**63) if person == 5 else person) for person in range(12)],
    )
    rows = predict_lost_interest(
        log, make_friendships_df(spark, []), str(tmp_path / "model")
    ).collect()
    assert sorted((row.person_id, row.lost) for row in rows) == [
        (0, True),
        (5, True),
        (10, True),
    ]
    assert all(0.5 < row.probability <= 1 for row in rows)


def test_friendship_from_visits(data, tmp_path):
    sql = """SELECT by_who, what_page, count(*) / sum(count(*)) OVER (PARTITION BY what_page)
             FROM access_log GROUP BY 1, 2 QUALIFY by_who % 5 = 0 AND by_who <> what_page ORDER BY 1, 2"""
    pairs = query_duckdb(data.folder, sql)
    declared = set(
        query_duckdb(data.folder, "SELECT person_id, friend_id FROM friendships")
    )

    def predict(friendships, name):
        scored_df = predict_friendship_from_visits(
            data.access_log, friendships, data.profiles, str(tmp_path / name)
        )
        return sorted(scored_df.collect())

    rows = predict(data.friendships, "a")
    assert [row[:3] for row in rows] == [
        (a, b, (a, b) in declared) for a, b, _ in pairs
    ]
    assert_good_classifier(
        [row.declared for row in rows],
        [row.probability for row in rows],
        [p[2] for p in pairs],
    )
    masked_rows = predict(data.friendships.where("person_id % 5 != 0"), "b")
    assert [row.probability for row in masked_rows] == pytest.approx(
        [row.probability for row in rows], abs=1e-7
    )


def read_visited_pages(dataset, time_condition):
    return plain_graphs.declared(
        query_duckdb(
            dataset,
            f"SELECT by_who, what_page FROM access_log WHERE access_time {time_condition}",
        )
    )


def validate_recommendations(rows, visited_pages):
    """Assert that recommendations are eligible, complete and ranked, then return the page IDs per person."""
    pages = set().union(*visited_pages.values())
    recs_by_person = {person: [] for person in visited_pages}
    for row in sorted(rows):
        recs_by_person[row.person_id].append(row)
    for person, recs in recs_by_person.items():
        candidates = pages - visited_pages[person] - {person}
        assert (
            len({row.page_id for row in recs} & candidates)
            == len(recs)
            == min(8, len(candidates))
        )
        assert [row.place for row in recs] == list(range(1, len(recs) + 1))
        assert [row.score for row in recs] == sorted(
            (row.score for row in recs), reverse=True
        )
    return {
        person: {row.page_id for row in recs} for person, recs in recs_by_person.items()
    }


def test_infer_country_is_at_least_as_accurate_as_majority_vote(data):
    codes = dict(
        query_duckdb(
            data.folder, "SELECT page_id, min(country_code) FROM profiles GROUP BY 1"
        )
    )
    train_labels = {
        person: code
        for person, code in codes.items()
        if code is not None and person % 5
    }
    adjacency = plain_graphs.build_undirected_adjacency(
        query_duckdb(data.folder, "SELECT person_id, friend_id FROM friendships")
    )
    rows = infer_country(data.profiles, data.friendships).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        item for item in codes.items() if item[0] not in train_labels
    )

    def majority_vote(person):
        return plain_graphs.most_frequent(
            [train_labels[v] for v in adjacency.get(person, ()) if v in train_labels]
            or train_labels.values()
        )

    assert sum(code == predicted for _, code, predicted in rows) >= sum(
        code == majority_vote(person) for person, code, _ in rows
    )
    masked_profiles = data.profiles.selectExpr(
        "page_id", "if(page_id % 5 = 0, null, country_code) AS country_code"
    )
    assert collect_multiset(
        infer_country(masked_profiles, data.friendships).drop("known_code")
    ) == to_multiset(row[::2] for row in rows)


def test_infer_country_propagates_two_hops_and_uses_mode_for_isolated_nodes(spark):
    profiles = make_profiles_df(
        spark, [(1, 44), (2, None), (3, None), (6, 33), (7, 33), (10, 1)]
    )
    predictions_df = infer_country(
        profiles, make_friendships_df(spark, [(1, 2), (3, 2)])
    )
    assert collect_multiset(predictions_df) == to_multiset(
        [(2, None, 44), (3, None, 44), (10, 1, 33)]
    )


def test_forecast_beats_previous_day_baseline_and_uses_only_training_window(
    data, tmp_path
):
    sql = """SELECT what_page, count(*) FILTER (day = 10), count(*) FILTER (day = 9)
             FROM (SELECT *, floor(access_time / 86400) AS day FROM access_log WHERE what_page IS NOT NULL)
             GROUP BY 1 HAVING bool_or(day BETWEEN 0 AND 9) ORDER BY 1"""
    pages = query_duckdb(data.folder, sql)
    rows = sorted(forecast_page_traffic(data.access_log, str(tmp_path / "a")).collect())
    assert [row[:2] for row in rows] == [page[:2] for page in pages]
    assert min(row.forecast for row in rows) >= 0
    assert sum(abs(row.actual - row.forecast) for row in rows) < 0.9 * sum(
        abs(a - b) for _, a, b in pages
    )
    masked_forecast_df = forecast_page_traffic(
        data.access_log.where("access_time BETWEEN 0 AND 863999"), str(tmp_path / "b")
    )
    assert collect_multiset(masked_forecast_df.drop("actual")) == to_multiset(
        row[::2] for row in rows
    )


def test_embeddings_are_more_similar_for_friends_than_non_friends(
    spark, medium_dataset
):
    adjacency = plain_graphs.build_undirected_adjacency(
        query_duckdb(medium_dataset, "SELECT person_id, friend_id FROM friendships")
    )
    person_ids, vectors = zip(
        *sorted(queries.person_embeddings(spark, medium_dataset).collect())
    )
    vectors = np.array(vectors)
    assert list(person_ids) == sorted(adjacency)
    assert vectors.shape[1] == 32 and np.allclose(
        np.linalg.norm(vectors, axis=1), 1, atol=1e-5
    )
    pair_indices = np.triu_indices(len(person_ids), 1)
    adjacency_matrix = np.array(
        [[other in adjacency[person] for other in person_ids] for person in person_ids]
    )
    assert (
        area_under_curve(
            adjacency_matrix[pair_indices], (vectors @ vectors.T)[pair_indices]
        )
        > 0.85
    )


def test_crawler_and_click_burst_are_detected_as_anomalies(spark, data, tmp_path):
    # Both anomalous visitors are synthetic.
    crawler = [(-1, page, 170 * page) for page in range(5000)]
    burst = [(-2, page % 40, 500_040 + page // 2) for page in range(100)]
    log = data.access_log.union(make_access_log_df(spark, crawler + burst))
    scored_pdf = (
        unusual_visitors(log, data.friendships, str(tmp_path / "model"))
        .toPandas()
        .set_index("person_id")
    )
    assert (
        len(scored_pdf)
        == 2
        + query_duckdb(data.folder, "SELECT count(DISTINCT by_who) FROM access_log")[0][
            0
        ]
    )
    assert {-1, -2} <= set(scored_pdf.score.nlargest(10).index)
    assert scored_pdf.reason[-2] == "bursts"
    assert scored_pdf.score.median() < 2.5 and (scored_pdf.score > 6).mean() < 0.02
