"""Accuracy and consistency tests for trained-model queries, which have no exact expected output."""

from collections import Counter, defaultdict
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfwise.queries import evaluation, evaluation_sql, serving_sql, streams, training
from shelfwise.queries.features_sql import INTERACTIONS_FOR_ML
from shelfwise.queries.merges_sql import WINDOW_WITH_MESSAGES
from shelfwise.queries.streams_sql import MESSAGES_TO_POPULARITY
from tests.helpers import at, sort_rows, collect_records, rows


@pytest.fixture(scope="module")
def ratings(shop_db):
    return shop_db.sql(INTERACTIONS_FOR_ML).fetchall()


@pytest.fixture(scope="module")
def split(shop_db):
    ratings_by_split = defaultdict(list)
    for *rating, _, split_name in shop_db.sql(evaluation_sql.HOLDOUT_SPLIT).fetchall():
        ratings_by_split[split_name].append(tuple(rating))
    return ratings_by_split


def group_products_by_user(ratings) -> dict[str, set]:
    products_by_user = defaultdict(set)
    for user, product, *_ in ratings:
        products_by_user[user].add(product)
    return dict(products_by_user)


def get_scorable_holdout(split) -> list[tuple]:
    users, products, _ = map(set, zip(*split["train"]))
    return [row for row in split["holdout"] if row[0] in users and row[1] in products]


def compute_rating_stddev(ratings) -> float:
    return np.std([rating for *_, rating in ratings])


def error(ratings, predict) -> float:
    return np.sqrt(
        np.mean([(predict(user, product) - r) ** 2 for user, product, r in ratings])
    )


def assert_factors_fit(factors: list[dict], ratings) -> None:
    vectors = {(row["kind"], row["id"]): np.array(row["factors"]) for row in factors}
    counts = Counter(
        key for rating in ratings for key in zip(("user", "product"), rating)
    )
    assert {(row["kind"], row["id"]): row["ratings"] for row in factors} == counts
    assert {len(vector) for vector in vectors.values()} == {32}
    rmse = error(
        ratings,
        lambda user, product: vectors["user", user] @ vectors["product", product],
    )
    assert rmse <= 0.95 * compute_rating_stddev(ratings)


def test_stored_model_fits_ratings(spark, shop_dir, ratings):
    assert_factors_fit(
        collect_records(training.train_mf_recommender(spark, shop_dir)), ratings
    )


def test_each_retained_version_fits_its_training_window(spark, shop_dir, shop_db):
    factors = collect_records(training.versioned_models(spark, shop_dir))
    versions = {(row["model_version"], row["is_current"]) for row in factors}
    assert versions == {(date(2026, 3, 24), True), (date(2026, 3, 31), False)}
    for version, _ in versions:
        date_filter = f"BETWEEN DATE '{version}' - 30 AND DATE '{version}'"
        window_ratings = shop_db.sql(
            INTERACTIONS_FOR_ML.replace(">= DATE '2026-03-01'", date_filter)
        ).fetchall()
        assert_factors_fit(
            [row for row in factors if row["model_version"] == version], window_ratings
        )


def test_retraining_fully_replaces_previous_model(spark, shop_dir, ratings):
    result = collect_records(training.retrain_recommender(spark, shop_dir))
    users, products, _ = map(set, zip(*ratings))
    counts = Counter(rating[:2] for rating in ratings)
    for row in result:
        assert row["in_model"] == (
            row["user_id"] in users and row["product_id"] in products
        )
        assert row["ratings"] == counts[row["user_id"], row["product_id"]]
    assert not all(row["in_model"] for row in result)
    predictions = {
        (row["user_id"], row["product_id"]): row["predicted_rating"] for row in result
    }
    assert error(
        ratings, lambda *pair: predictions[pair]
    ) <= 0.95 * compute_rating_stddev(ratings)


def test_exported_factors_cover_rated_products(spark, shop_dir, ratings):
    result = collect_records(training.export_item_factors(spark, shop_dir))
    assert {row["product_id"]: row["ratings"] for row in result} == Counter(
        r[1] for r in ratings
    )
    for row in result:
        assert len(row["embedding"]) == 32 and any(row["embedding"])
        assert row["updated_at"] == at("2026-03-31 22:00")
        assert row["train_rmse"] <= 0.95 * compute_rating_stddev(ratings)


def test_holdout_rmse_is_consistent_with_predictions(spark, shop_dir, split):
    result = collect_records(evaluation.evaluate_mf_rmse(spark, shop_dir))
    scored_counts = {
        tuple(row.values())[:3]: row["observations"] for row in result if row["scored"]
    }
    predictions = {
        (row["user_id"], row["product_id"]): row["predicted_rating"] for row in result
    }
    scorable = get_scorable_holdout(split)
    train_mean = np.mean([rating for *_, rating in split["train"]])

    assert scored_counts == Counter(scorable)
    assert sum(row["observations"] for row in result) == len(split["holdout"])
    assert result[0]["rmse"] == pytest.approx(
        error(scorable, lambda *pair: predictions[pair])
    )
    assert result[0]["baseline_rmse"] == pytest.approx(
        error(scorable, lambda *pair: train_mean)
    )
    assert result[0]["rmse"] <= 1.5 * result[0]["baseline_rmse"]


def test_ranking_metrics_are_consistent_with_recommendations(spark, shop_dir, split):
    result = collect_records(evaluation.evaluate_mf_ranking(spark, shop_dir))
    train = group_products_by_user(split["train"])
    holdout = group_products_by_user(split["holdout"])
    assert sorted(row["user_id"] for row in result) == sorted(
        train.keys() & holdout.keys()
    )
    for row in result:
        relevant = holdout[row["user_id"]]
        hits = len(relevant.intersection(row["recommended"]))
        assert len(set(row["recommended"])) == 10
        assert (row["relevant"], row["hits"]) == (len(relevant), hits)
        assert (row["precision_at_10"], row["recall_at_10"]) == (
            hits / 10,
            hits / len(relevant),
        )
    assert result[0]["train_rmse"] <= 0.95 * compute_rating_stddev(split["train"])


def test_tuning_selects_lowest_holdout_rmse(spark, shop_dir, split):
    result = collect_records(training.tune_mf_recommender(spark, shop_dir))
    (best,) = [row for row in result if row["is_best"]]
    assert len({row["rmse"] for row in result}) == 4
    assert (
        best["rmse"]
        == min(row["rmse"] for row in result)
        <= 1.5 * best["baseline_rmse"]
    )
    assert best["train_ratings"] == len(split["train"])
    assert best["scored_ratings"] == len(get_scorable_holdout(split))


def test_implicit_model_holdout_recall_beats_random_baseline(spark, shop_dir, split):
    result_df = training.train_implicit_recommender(spark, shop_dir)
    recommended = group_products_by_user(rows(result_df, "user_id", "product_id"))
    train = group_products_by_user(split["train"])
    holdout = group_products_by_user(split["holdout"])

    assert recommended.keys() == train.keys()
    assert all(len(recommended[user] - train[user]) == 10 for user in train)
    recalls = [
        len(recommended[u] & holdout[u]) / len(holdout[u])
        for u in recommended
        if u in holdout
    ]
    assert np.mean(recalls) >= 5 * 10 / len(set().union(*train.values()))


def test_new_users_with_a_known_product_are_folded_in(spark, shop_dir, shop_db):
    expected = shop_db.sql(f"""
        SELECT user_id, count(*) FROM ({INTERACTIONS_FOR_ML})
        SEMI JOIN product_embeddings USING (product_id) ANTI JOIN user_embeddings USING (user_id)
        GROUP BY user_id""")
    result_df = training.fold_in_new_users(spark, shop_dir)
    assert rows(result_df, "user_id", "ratings") == sort_rows(expected.fetchall())


def test_reranker_predicts_next_week_engagement(spark, shop_dir, shop_db):
    result = training.rerank_candidates(spark, shop_dir).toArrow()
    requests_sql = "FROM recommendation_requests WHERE endpoint = 'recommend'"
    candidates = shop_db.sql(
        serving_sql.build_recommendations_sql(requests_sql, 30)
    ).to_arrow_table()
    columns = ("user_id", "product_id", "predicted_rating")
    assert rows(result, *columns) == rows(candidates, *columns)

    ranked = [
        (user, -score) for user, _, score in rows(result, "user_id", "rank", "score")
    ]
    assert ranked == sorted(ranked)
    scores = result["score"].to_numpy()
    engaged = result["engaged"].to_numpy()
    assert 0 <= scores.min() and scores.max() <= 1
    assert np.mean(scores[engaged, None] > scores[~engaged]) >= 0.7


def test_daily_run_serves_all_requesting_users_from_history_and_messages(
    spark, shop_dir, shop_db
):
    result = streams.messages_to_recommendations(spark, shop_dir).toArrow()
    expected_warm_flags = shop_db.sql(
        f"""
        SELECT DISTINCT user_id, user_id IN (
            SELECT user_id FROM ({WINDOW_WITH_MESSAGES})
            WHERE user_id IS NOT NULL AND product_id IS NOT NULL)
        FROM recommendation_requests WHERE endpoint = 'recommend' AND user_id IS NOT NULL"""
    )
    assert rows(result, "user_id", "is_warm") == sort_rows(
        expected_warm_flags.fetchall() * 10
    )

    popular_products = shop_db.sql(f"""
        SELECT product_id, views / max(views) OVER () FROM ({MESSAGES_TO_POPULARITY})
        ORDER BY {serving_sql.POPULARITY_ORDER}""").fetchall()
    for _, rank, is_warm, product, predicted, pop_score, blended_score in rows(result):
        if is_warm:
            assert (product, pop_score) in popular_products
            assert blended_score == pytest.approx(0.7 * predicted + 0.3 * pop_score)
        else:
            assert (product, blended_score) == popular_products[rank - 1]


def test_two_stage_serving_selects_source_per_user_and_retains_engaged_products(
    spark, shop_dir, shop_db, ratings
):
    result = rows(training.serve_two_stage(spark, shop_dir))
    known_users = {
        user
        for (user,) in shop_db.sql("SELECT user_id FROM user_embeddings").fetchall()
    }
    known_products = {
        product
        for (product,) in shop_db.sql(
            "SELECT product_id FROM product_embeddings"
        ).fetchall()
    }
    rated = group_products_by_user(ratings)
    for user, _, source, _, predicted, score in result:
        usable_history = (
            rated.get(user)
            if user in known_users
            else rated.get(user, set()) & known_products
        )
        assert source == (
            "popular"
            if not usable_history
            else "model" if user in known_users else "folded_in"
        )
        assert (predicted is None) == (score is None) == (source == "popular")
    assert set(Counter(row[0] for row in result).values()) == {10}

    candidates_sql = serving_sql.build_recommendations_sql(
        "SELECT user_id FROM user_embeddings", 30
    )
    recent_events_sql = (
        "FROM fact_events WHERE event_date BETWEEN '2026-03-25' AND '2026-03-31'"
    )
    join_keys = "user_id, product_id"
    engaged = shop_db.sql(
        f"SELECT {join_keys} FROM ({candidates_sql}) SEMI JOIN ({recent_events_sql}) USING ({join_keys})"
    )
    recommended = group_products_by_user((row[0], row[3]) for row in result)
    assert (
        np.mean(
            [
                item in recommended[user]
                for user, item in engaged.fetchall()
                if user in recommended
            ]
        )
        > 0.75
    )


def test_content_model_beats_mean_baseline_on_holdout_embeddings(spark, shop_dir):
    larger_shop_dir = str(Path(shop_dir).with_name("sf0.1"))
    embeddings = pq.read_table(f"{larger_shop_dir}/product_embeddings.parquet")
    ground_truth = dict(rows(embeddings, "product_id", "embedding"))
    result = rows(training.content_product_vectors(spark, larger_shop_dir))
    assert all(
        (split == "holdout") == (product in ground_truth)
        for product, split, _ in result
    )

    actual, predicted = map(
        np.array,
        zip(*((ground_truth[p], v) for p, _, v in result if p in ground_truth)),
    )
    assert ((actual - predicted) ** 2).sum() < 0.5 * (
        (actual - actual.mean(axis=0)) ** 2
    ).sum()
