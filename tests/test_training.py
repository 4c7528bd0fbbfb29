"""Tests for model training, persistence and fold-in on small synthetic datasets."""

from datetime import date
from pathlib import Path
from unittest import mock

import numpy as np
import pytest

from shelfwise.operators import (
    evaluation,
    factorization,
    fold_in,
    least_squares,
    rating_blocks,
)
from shelfwise.operators.factor_model import FactorModel
from shelfwise.operators.factorization import TrainingSettings
from shelfwise.operators.ratings import train_and_holdout
from shelfwise.plans import training
from shelfwise.sources import schemas
from shelfwise.sources.files import FileSystem
from tests.helpers import (
    RUN_DATE,
    SimulatedCrash,
    at,
    crash_in,
    failed_write_of,
    make_df,
    collect_records,
    rows,
)
from tests.stages import tasks_by_stage

RATING_SCHEMA = "user_id string, product_id string, rating double"
SMALL_MODEL_SETTINGS = TrainingSettings(factors=2, l2=0.001)


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic rank-2 ratings, including user IDs that differ only in case or whitespace."""
    rng = np.random.default_rng(1)
    users = {
        user: rng.uniform(0, 1.5, 2)
        for user in ["", "u", "U", " u", *map(str, range(56))]
    }
    products = {str(i): rng.uniform(0, 1.5, 2) for i in range(20)}
    ratings = [(u, p, float(users[u] @ products[p])) for u in users for p in products]
    return make_df(spark, RATING_SCHEMA, ratings)


def factors(spark, value: float):
    return make_df(spark, schemas.MODEL_FACTORS, [("user", "ann", 1, [value])])


@pytest.mark.parametrize(
    "share_size", [500_000, 30], ids=["whole ids", "hot ids in shares"]
)
def test_training_recovers_low_rank_structure_on_holdout(
    warehouse, planted, monkeypatch, share_size
):
    monkeypatch.setattr(factorization, "MAX_RATINGS_PER_NUMBER", share_size)
    train_df, holdout_df = train_and_holdout(planted)
    model = training.train(
        training.model_store(warehouse), train_df, RUN_DATE, SMALL_MODEL_SETTINGS
    )

    assert evaluation.rmse(model, holdout_df) < 0.05
    assert rows(model.users, "user_id", "ratings") == rows(
        train_df.groupBy("user_id").count()
    )
    assert model.products.count() == 20


@pytest.mark.parametrize("implicit", [False, True], ids=["explicit", "implicit"])
def test_hot_and_regular_user_factors_satisfy_normal_equations(
    spark, planted, monkeypatch, implicit
):
    monkeypatch.setattr(factorization, "MAX_RATINGS_PER_NUMBER", 30)
    hot_user_ratings = [("kiosk", str(i % 45), 1.0 + i % 3) for i in range(100)]
    ratings_df = planted.union(make_df(spark, RATING_SCHEMA, hot_user_ratings))
    factors_df = factorization.TrainingSet(ratings_df, implicit).fit(
        TrainingSettings(2, 0.1, 3)
    )
    vectors = {
        (row["kind"], row["id"]): np.array(row["factors"])
        for row in collect_records(factors_df)
    }
    products = [entity_id for kind, entity_id in vectors if kind == "product"]

    for user in ("kiosk", "u"):
        user_ratings = rows(
            ratings_df.filter(ratings_df.user_id == user), "product_id", "rating"
        )
        if implicit:
            strengths = np.array(
                [
                    sum(r for p, r in user_ratings if p == product_id)
                    for product_id in products
                ]
            )
            product_ids, targets, weights, num_ratings = (
                products,
                strengths > 0,
                1 + strengths,
                len(dict(user_ratings)),
            )
        else:
            (product_ids, targets), weights, num_ratings = (
                zip(*user_ratings),
                np.ones(len(user_ratings)),
                len(user_ratings),
            )
        design_matrix = np.array(
            [vectors["product", product_id] for product_id in product_ids]
        )
        gram = design_matrix.T * weights @ design_matrix + 0.1 * num_ratings * np.eye(2)
        expected = np.linalg.solve(gram, design_matrix.T * weights @ targets)
        assert vectors["user", user] == pytest.approx(expected, abs=1e-5)


def test_splitting_hot_key_keeps_predictions_within_tolerance(
    spark, planted, monkeypatch
):
    ratings_df = planted.union(planted.filter("product_id = '0'"))
    predictions = []
    for shard_size in (120, 119):
        monkeypatch.setattr(factorization, "MAX_RATINGS_PER_NUMBER", shard_size)
        model = FactorModel.from_factors(factorization.TrainingSet(ratings_df).fit())
        predictions.append([row[-1] for row in rows(model.predict(planted))])
    assert 0 < np.abs(np.subtract(*predictions)).max() < 0.01


@pytest.mark.parametrize(
    ("implicit", "share_size"),
    [(False, 50), (True, 500_000)],
    ids=["explicit with hot ids", "implicit"],
)
def test_block_based_training_matches_shuffle_based_training(
    spark, planted, monkeypatch, implicit, share_size
):
    monkeypatch.setattr(factorization, "MAX_RATINGS_PER_NUMBER", share_size)
    monkeypatch.setattr(factorization, "MAX_SHUFFLED_RATINGS", 0)
    monkeypatch.setattr(factorization, "MAX_BLOCK_RATINGS", 500)
    monkeypatch.setattr(rating_blocks, "TEAM_BLOCKS", 2)
    hot_user_ratings = [("kiosk", str(i % 45), 1.0 + i % 3) for i in range(100)]
    ratings_df = planted.union(
        make_df(
            spark,
            RATING_SCHEMA,
            [*hot_user_ratings, ("rare", "3", 1.5), ("rare", "40", 3.0)],
        )
    )
    training_set = factorization.TrainingSet(ratings_df, implicit)
    settings = TrainingSettings(factors=4, max_iterations=2)
    block_factors = rows(training_set.fit(settings))
    monkeypatch.setattr(training_set, "_blocks", {})
    shuffle_factors = rows(training_set.fit(settings))

    assert [row[:3] for row in block_factors] == [row[:3] for row in shuffle_factors]
    actual, expected = (
        np.array([row[3] for row in model])
        for model in (block_factors, shuffle_factors)
    )
    assert actual == pytest.approx(expected, abs=1e-5)


def test_additional_iterations_run_one_task_per_block_without_shuffle(
    spark, planted, monkeypatch
):
    monkeypatch.setattr(factorization, "MAX_SHUFFLED_RATINGS", 0)
    monkeypatch.setattr(factorization, "MAX_BLOCK_RATINGS", 400)
    training_set = factorization.TrainingSet(planted)
    with tasks_by_stage(spark) as one_iteration_tasks:
        training_set.fit(TrainingSettings(max_iterations=1))
    with tasks_by_stage(spark) as three_iteration_tasks:
        training_set.fit(TrainingSettings(max_iterations=3))

    assert sorted(three_iteration_tasks) == sorted([*one_iteration_tasks, 3, 3, 3, 3])


@pytest.mark.parametrize("implicit", [False, True], ids=["explicit", "implicit"])
def test_fit_each_matches_individual_fits(planted, monkeypatch, implicit):
    monkeypatch.setattr(factorization, "MAX_SHUFFLED_RATINGS", 0)
    training_set = factorization.TrainingSet(planted, implicit)
    grid = [
        TrainingSettings(2, 0.1, 2),
        TrainingSettings(2, 0.1, 1),
        TrainingSettings(3, 0.3, 2),
    ]
    for settings, factors_df in zip(grid, training_set.fit_each(grid), strict=True):
        batch_factors, individual_factors = rows(factors_df), rows(
            training_set.fit(settings)
        )
        assert [row[:3] for row in batch_factors] == [
            row[:3] for row in individual_factors
        ]
        actual, expected = (
            np.array([row[3] for row in model])
            for model in (batch_factors, individual_factors)
        )
        assert actual == pytest.approx(expected, abs=1e-6)


def test_tuning_scans_ratings_once_per_half_iteration_for_all_settings(
    warehouse, planted, monkeypatch
):
    monkeypatch.setattr(factorization, "MAX_SHUFFLED_RATINGS", 0)
    grid = [TrainingSettings(2, l2, max_iterations=3) for l2 in (0.1, 0.3)]
    blocks_cls = rating_blocks.RatingBlocks
    with mock.patch.object(
        blocks_cls, "solve", autospec=True, side_effect=blocks_cls.solve
    ) as solve_spy:
        report_df = training.tune(
            training.model_store(warehouse), planted, RUN_DATE, grid
        )

    # The first two iterations are shared; the final iteration runs separately for each model.
    assert solve_spy.call_count == 2 * (2 + len(grid))
    assert rows(report_df, "l2_reg", "is_best") == [(0.1, True), (0.3, False)]


def test_embedding_export_is_atomic_and_preserves_dimension(spark, warehouse):
    def export_model(value: float, size: int):
        vectors = [(kind, "a", 1, [value] * size) for kind in factorization.KINDS]
        model = FactorModel.from_factors(
            make_df(spark, schemas.MODEL_FACTORS, vectors), size
        )
        training.export_embeddings(warehouse, model, at("2026-03-31 22:00"))

    export_model(1.0, size=16)
    with failed_write_of("user_embeddings"):
        export_model(2.0, size=32)
    pair_df = make_df(spark, "user_id string, product_id string", [("a", "a")])
    assert rows(training.load_exported_model(warehouse).predict(pair_df)) == [
        ("a", "a", 16.0)
    ]


def test_model_trained_on_empty_ratings_clears_exported_embeddings(spark, warehouse):
    now = at("2026-03-31 22:00")
    embeddings_table = warehouse.table(schemas.PRODUCT_EMBEDDINGS)
    embeddings_table.create(
        make_df(spark, schemas.PRODUCT_EMBEDDINGS, [("stale", [1.0], now)])
    )

    model = training.train(
        training.model_store(warehouse), make_df(spark, RATING_SCHEMA, []), RUN_DATE
    )
    training.export_embeddings(warehouse, model, now)

    assert rows(embeddings_table.verify().read()) == []


@pytest.mark.parametrize("separate_runs", [False, True])
def test_model_store_retains_latest_versions_and_rolls_back(
    spark, warehouse, separate_runs
):
    store = training.model_store(warehouse, keep=2)
    for day in range(1, 6):
        if separate_runs:
            store = training.model_store(warehouse, keep=2)
        store.publish(factors(spark, float(day)), date(2026, 3, day), {"factors": 1})
    assert len(list(Path(store.path, "slots").iterdir())) == (3 if separate_runs else 2)

    assert store.roll_back().version == "2026-03-04"
    assert rows(store.all_factors(), "model_version", "factors", "is_current") == [
        (date(2026, 3, 4), [4.0], True),
        (date(2026, 3, 5), [5.0], False),
    ]
    with pytest.raises(LookupError):
        store.roll_back()


def test_interrupted_publish_keeps_previous_model_current(spark, warehouse):
    store = training.model_store(warehouse)
    store.publish(factors(spark, 1.0), RUN_DATE, {"factors": 1})
    with crash_in(FileSystem, "move"), pytest.raises(SimulatedCrash):
        store.publish(factors(spark, 2.0), RUN_DATE, {"factors": 1})
    assert rows(training.load_model(store).users, "embedding") == [([1.0],)]

    store.publish(factors(spark, 3.0), RUN_DATE, {"factors": 1})
    assert rows(training.load_model(store).users, "embedding") == [([3.0],)]


@pytest.mark.parametrize("chunk", [20_000, 12], ids=["one chunk", "several chunks"])
def test_fold_in_solves_ridge_regression_per_new_user(spark, monkeypatch, chunk):
    monkeypatch.setattr(least_squares, "CHUNK_EQUATIONS", chunk)
    rng = np.random.default_rng(2)
    products = {"zero": np.zeros(3), **{str(i): rng.normal(size=3) for i in range(50)}}
    ratings = [
        ("busy", str(rng.integers(50)), float(rng.choice([1, 3]))) for _ in range(300)
    ]
    ratings += [("", "7", 1.0), ("", "7", 3.0), ("blank", "zero", 1.5)]
    ignored_ratings = [
        ("known", "7", 1.0),
        ("busy", "unknown", 3.0),
        ("lost", "unknown", 1.0),
    ]
    model = FactorModel(
        make_df(
            spark, "user_id string, embedding array<double>", [("known", [0.0] * 3)]
        ),
        make_df(spark, "product_id string, embedding array<double>", products.items()),
        size=3,
    )

    result = collect_records(
        fold_in.fold_in_users(
            model, make_df(spark, RATING_SCHEMA, ratings + ignored_ratings)
        )
    )

    assert {row["user_id"] for row in result} == {"busy", "", "blank"}
    for row in result:
        samples = [
            (products[p], rating)
            for user, p, rating in ratings
            if user == row["user_id"]
        ]
        design_matrix = np.vstack(
            [[vector for vector, _ in samples], np.sqrt(0.1) * np.eye(3)]
        )
        solution, (min_objective,), *_ = np.linalg.lstsq(
            design_matrix, [rating for _, rating in samples] + [0] * 3
        )
        assert row["ratings"] == len(samples)
        assert row["embedding"] == pytest.approx(solution)
        assert row["objective"] == pytest.approx(min_objective)
