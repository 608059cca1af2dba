"""Tests that compare ratings with brute-force implementations and evaluate trained models on held-out data."""

from collections import Counter, defaultdict
from datetime import date
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from race_lake import schemas
from race_lake.layers.history import LayerReader
from race_lake.models import dominance, jobs, podium, track_type
from race_lake.sql_definitions import build_query
from race_lake.storage.scratch import materialize
from tests.builders import document, raw_row, create_df, result, write_tables
from tests.compare import run_sql, to_sorted_tuples


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request, monkeypatch):
    """Return the sample or messy data directory, forcing the large-race code paths for the messy data."""
    if request.param == "messy_dir":
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(dominance, "_MAX_PAIRED_TIE", 1)
    return request.getfixturevalue(request.param)


def load_non_null_facts(data_dir, *required_columns):
    facts = run_sql(data_dir, build_query("facts")).to_pylist()
    return [
        fact
        for fact in facts
        if all(fact[column] is not None for column in required_columns)
    ]


def group_facts(facts, *columns):
    groups = defaultdict(list)
    for fact in facts:
        groups[tuple(fact[column] for column in columns)].append(fact)
    return groups


def head_to_head_score(fact, other):
    return 0.5 if fact["rank"] == other["rank"] else float(fact["rank"] < other["rank"])


def test_elo_ratings_match_brute_force_pairwise_calculation(spark, data_dir):
    ratings = defaultdict(lambda: 1500.0)
    expected = {}

    def compute_residual(fact, other):
        rating_diff = ratings[other["driver_Id"]] - ratings[fact["driver_Id"]]
        return head_to_head_score(fact, other) - 1 / (1 + 10 ** (rating_diff / 400))

    seasons = group_facts(
        load_non_null_facts(data_dir, "season_year", "race_Id", "driver_Id", "rank"),
        "season_year",
    )
    for (season,), facts in sorted(seasons.items()):
        residuals = defaultdict(list)
        for race in (
            race for race in group_facts(facts, "race_Id").values() if len(race) > 1
        ):
            for fact in race:
                residuals[fact["driver_Id"]].append(
                    mean(
                        compute_residual(fact, other)
                        for other in race
                        if other is not fact
                    )
                )
        for driver, values in residuals.items():
            expected[season, driver] = (
                len(values),
                ratings[driver],
                ratings[driver] + 400 * mean(values),
            )
            ratings[driver] = expected[season, driver][2]

    actual = to_sorted_tuples(jobs.driver_elo_ratings(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(expected)
    assert np.allclose(
        [row[2:] for row in actual],
        [expected[row[:2]] for row in actual],
        rtol=1e-10,
        atol=0,
    )


def test_dominance_scores_match_exact_pagerank_solution(spark, data_dir):
    facts = load_non_null_facts(data_dir, "race_Id", "driver_Id", "rank")
    driver_index = {
        driver: index
        for index, driver in enumerate(sorted({fact["driver_Id"] for fact in facts}))
    }
    num_drivers = len(driver_index)
    facts_by_race_rank = group_facts(facts, "race_Id", "rank")
    adjacency = np.zeros((num_drivers, num_drivers))
    for fact in facts:
        for fact_ahead in facts_by_race_rank.get(
            (fact["race_Id"], fact["rank"] - 1), []
        ):
            adjacency[
                driver_index[fact_ahead["driver_Id"]], driver_index[fact["driver_Id"]]
            ] += 1
    out_degree = adjacency.sum(axis=0)
    transition_matrix = np.where(
        out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / num_drivers
    )
    expected_scores = np.linalg.solve(
        np.eye(num_drivers) - 0.85 * transition_matrix, np.full(num_drivers, 0.15)
    )

    actual = to_sorted_tuples(jobs.driver_dominance_scores(spark, data_dir))
    assert [row[:3] for row in actual] == list(
        zip(driver_index, adjacency.sum(axis=1), out_degree)
    )
    assert [row[3] for row in actual] == pytest.approx(expected_scores, rel=0.004)


def test_driver_and_team_effects_match_ridge_regression(spark, data_dir):
    races = group_facts(
        load_non_null_facts(data_dir, "race_Id", "driver_Id", "team_Id", "rank"),
        "race_Id",
    ).values()
    samples = [(fact, race) for race in races if len(race) > 1 for fact in race]
    scores = np.array(
        [
            mean(head_to_head_score(fact, other) for other in race if other is not fact)
            for fact, race in samples
        ]
    )
    entities = sorted(
        {
            (kind, fact[f"{kind}_Id"])
            for fact, _ in samples
            for kind in ("driver", "team")
        }
    )
    entity_index = {entity: index for index, entity in enumerate(entities)}
    design = np.zeros((len(samples), len(entities)))
    for row, (fact, _) in enumerate(samples):
        design[
            row,
            [
                entity_index["driver", fact["driver_Id"]],
                entity_index["team", fact["team_Id"]],
            ],
        ] = 1
    effects = np.linalg.solve(
        design.T @ design + 5 * np.eye(len(entities)),
        design.T @ (scores - scores.mean()),
    )

    actual = to_sorted_tuples(jobs.driver_and_team_effects(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (*entity, count) for entity, count in zip(entities, design.sum(axis=0))
    ]
    assert [row[3] for row in actual] == pytest.approx(1 + effects, abs=0.002)


def test_podium_model_beats_baseline_log_loss_on_held_out_seasons(spark, sample_dir):
    facts = load_non_null_facts(sample_dir, "race_Id", "driver_Id", "race_Date")
    on_podium = {
        (fact["race_Id"], fact["driver_Id"]): fact["rank"] is not None
        and fact["rank"] <= 3
        for fact in facts
    }
    test_keys = {
        (fact["race_Id"], fact["driver_Id"])
        for fact in facts
        if fact["race_Date"] >= podium.PREDICTION_START_DATE
    }

    actual = to_sorted_tuples(jobs.predict_podium(spark, sample_dir))

    assert [(row[:2], row[3]) for row in actual] == [
        (key, on_podium[key]) for key in sorted(test_keys)
    ]
    labels, probabilities = (
        np.array([row[index] for row in actual]) for index in (3, 4)
    )
    base_rate = mean(on_podium[key] for key in on_podium.keys() - test_keys)
    model_loss, baseline_loss = (
        -np.log(np.where(labels, p, 1 - p)).mean() for p in (probabilities, base_rate)
    )
    assert model_loss < 0.8 * baseline_loss


def test_podium_predictions_have_no_leakage_from_same_day_or_future_results(
    spark, messy_dir
):
    reader = LayerReader(spark, messy_dir)
    cutoff_date = date(2023, 6, 1)
    facts_df = materialize(reader.facts)
    last_race_date = (
        facts_df.filter(F.col("race_Date") <= cutoff_date)
        .agg(F.max("race_Date"))
        .first()[0]
    )
    altered_position = F.when(F.col("race_Date") >= last_race_date, "1").otherwise(
        F.col("driver_Race_Final_Position")
    )

    def predict_probabilities(df):
        predictions_df = podium.predict_podiums(df, reader.circuits).filter(
            F.col("race_Date") <= last_race_date
        )
        return {row[:2]: row.probability for row in predictions_df.collect()}

    expected = predict_probabilities(facts_df)
    assert expected and all(0 < probability < 1 for probability in expected.values())
    assert predict_probabilities(
        facts_df.withColumn("driver_Race_Final_Position", altered_position)
    ) == pytest.approx(expected, abs=1e-6)


def test_podium_probability_defaults_to_half_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_race=[raw_row(1, "2024-05-06", document("r", [result("ada", None)]))],
    )
    assert to_sorted_tuples(jobs.predict_podium(spark, data_dir)) == [
        ("r", "ada", date(2024, 5, 5), True, 0.5)
    ]


def test_track_type_model_beats_majority_class_baseline(spark, sample_dir):
    predictions = jobs.predict_track_type(spark, sample_dir).collect()
    labelled_rows = [row for row in predictions if row.known_type]
    baseline_accuracy = Counter(row.known_type for row in labelled_rows).most_common(1)[
        0
    ][1] / len(labelled_rows)

    assert (
        len(predictions)
        == LayerReader(spark, sample_dir)
        .circuits.filter("circuit_Id IS NOT NULL")
        .count()
    )
    assert all(
        row.predicted_type and 1 / 3 <= row.confidence <= 1 for row in predictions
    )
    assert (
        mean(row.predicted_type == row.known_type for row in labelled_rows)
        > baseline_accuracy + 0.2
    )


def test_track_type_prediction_has_no_leakage_from_own_label(spark, sample_dir):
    reader = LayerReader(spark, sample_dir)
    target_id = (
        reader.circuits.filter("track_type = 'hybrid'")
        .agg(F.min("circuit_Id"))
        .first()[0]
    )

    def predict_with_label(label):
        is_target = F.col("circuit_Id") == target_id
        circuits_df = reader.circuits.withColumn(
            "track_type", F.when(is_target, label).otherwise(F.col("track_type"))
        )
        return tuple(
            track_type.predict_track_types(circuits_df, reader.facts)
            .filter(is_target)
            .first()[2:]
        )

    assert predict_with_label("street") == pytest.approx(
        predict_with_label(None), abs=1e-5
    )


def test_sole_labelled_circuit_gets_null_prediction(spark):
    rows = [
        {"circuit_Id": "a", "track_type": "street", "corners": 9},
        {"circuit_Id": "b", "track_type": "oval"},
    ]
    circuits_df = create_df(spark, rows, schemas.DIM_CIRCUITS)
    facts_df = create_df(spark, [], schemas.FACT_RACE_RESULTS)
    predictions_df = track_type.predict_track_types(circuits_df, facts_df)
    assert to_sorted_tuples(predictions_df) == [
        ("a", "street", None, None),
        ("b", None, "street", 1),
    ]


def squared_distances(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_profile_clustering_cost_is_close_to_best_kmeans_restart(spark, data_dir):
    facts_by_driver = {
        driver: facts
        for (driver,), facts in group_facts(
            load_non_null_facts(data_dir, "driver_Id"), "driver_Id"
        ).items()
    }
    outcome_predicates = (
        lambda fact: fact["rank"] is not None and fact["rank"] <= 3,
        lambda fact: fact["points"] > 0,
        lambda fact: fact["rank"] is None,
    )

    actual = to_sorted_tuples(jobs.cluster_driver_profiles(spark, data_dir))

    assert [row[:5] for row in actual] == sorted(
        (
            driver,
            len(facts),
            *(
                sum(map(predicate, facts)) / len(facts)
                for predicate in outcome_predicates
            ),
        )
        for driver, facts in facts_by_driver.items()
        if len(facts) >= 5
    )
    points = np.array([row[2:5] for row in actual])
    labels = np.array([row[5] for row in actual])
    distances = squared_distances(points, labels)
    assert set(labels) == set(range(5))
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99

    rng, costs = np.random.default_rng(0), []
    for _ in range(40):
        trial_distances = (
            (points[:, None] - rng.choice(points, 5, replace=False)) ** 2
        ).sum(axis=2)
        for _ in range(30):
            trial_distances = squared_distances(points, trial_distances.argmin(axis=1))
        costs.append(trial_distances.min(axis=1).sum())
    assert distances[np.arange(len(labels)), labels].sum() <= 1.25 * min(costs)


def test_each_distinct_profile_gets_own_cluster_when_fewer_than_k(spark, tmp_path):
    results = [
        result("ada", position="1"),
        result("bo", position="2"),
        result("cy", position="NC"),
    ]
    races = [raw_row(n, "2024-05-06", document(f"r{n}", results)) for n in range(5)]
    clustered_df = jobs.cluster_driver_profiles(
        spark, write_tables(tmp_path, raw_race=races)
    )
    assert to_sorted_tuples(clustered_df.select("driver_Id", "cluster")) == [
        ("ada", 1),
        ("bo", 1),
        ("cy", 0),
    ]
