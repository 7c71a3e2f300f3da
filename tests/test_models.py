"""Tests for model quality on held-out data and behaviour with minimal training data."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array

from shoptide.models import search_routing
from shoptide.models.age_cohort import infer_membership
from shoptide.models.click_forecast import forecast_clicks
from shoptide.models.product_vectors import learn_vectors, nearest_products
from shoptide.models.recommendations import Recommender, user_interests
from shoptide.models.segments import segment_users
from shoptide.models.session_payment import early_session_features, predict_payments
from shoptide.models.topics import assign_topics
from shoptide.plans import predictions
from shoptide.plans import sql_terms as sql
from shoptide.plans.periods import FIRST_LOG_DATE, SPLIT_DATE
from shoptide.session import session_settings
from shoptide.sources.tables import load_table
from shoptide.workspace import materialize
from tests.support import (
    connect_duckdb,
    make_dataframe,
    make_message,
    collect_sorted_rows,
    make_action,
)


def query_to_pandas(data_dir, query) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).df()


def compute_reference_auc(scored_rows) -> float:
    positive_scores = np.array(
        [probability for _, label, probability in scored_rows if label is True]
    )
    negative_scores = np.array(
        [probability for _, label, probability in scored_rows if label is False]
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_payments_are_predicted_on_held_out_sessions(spark, medium_tables, capsys):
    scored_rows = collect_sorted_rows(
        predictions.session_payment_model(spark, medium_tables)
    )
    query = f"""
        SELECT session_id, bool_or(ts > start + INTERVAL 120 SECOND AND len({sql.parse_list_ids("pay_category_ids")}) > 0)
        FROM (SELECT *, min(ts) OVER (PARTITION BY session_id) AS start FROM {sql.SESSION_VISITS})
        WHERE start >= '{SPLIT_DATE}' GROUP BY 1"""
    assert {row[0]: row[1] for row in scored_rows} == dict(
        query_to_pandas(medium_tables, query).values
    )
    assert compute_reference_auc(scored_rows) >= 0.73
    reported_auc = float(capsys.readouterr().out.rpartition(":")[2])
    assert reported_auc == pytest.approx(compute_reference_auc(scored_rows), abs=0.005)


def test_events_after_observation_window_do_not_leak_into_features(spark):
    early_actions = [
        make_action(second, session, click=5, pay="5")
        for session in "ab"
        for second in (0, 120)
    ]
    visits = make_dataframe(
        spark,
        "user_visits",
        [
            *early_actions,
            make_action(121, "b", click=6, order="6", pay="6", search_keyword="x"),
        ],
    )
    features = early_session_features(visits).select(
        "session_id", "paid_later", vector_to_array("features")
    )
    (_, a_paid, a_features), (_, b_paid, b_features) = collect_sorted_rows(features)
    assert (a_paid, b_paid) == (False, True) and a_features == b_features


def test_all_negative_training_labels_give_low_payment_probabilities(spark, tmp_path):
    visits = make_dataframe(
        spark,
        "user_visits",
        [
            make_action(-10, "old"),
            make_action(-20, "older", click=1),
            make_action(10, "new"),
        ],
    )
    [(session, paid_later, probability)] = collect_sorted_rows(
        predict_payments(visits, "2017-10-16", f"{tmp_path}/model")
    )
    assert (session, paid_later) == ("new", False) and 0 <= probability < 0.5


def test_cohort_is_inferred_for_held_out_users(spark, medium_tables):
    scored_rows = collect_sorted_rows(
        predictions.age_cohort_model(spark, medium_tables)
    )
    assert all(user % 5 == 0 or label is None for user, label, _ in scored_rows)
    assert compute_reference_auc(scored_rows) >= 0.75


def test_scored_user_age_does_not_leak_into_prediction(spark, tmp_path):
    visits = make_dataframe(
        spark,
        "user_visits",
        [
            make_action(user=user, click=1 + user % 2)
            for user in (1, 2, 3, 4, 5, 7, 9, 15)
        ],
    )
    user_ages = [
        (1, 30),
        (2, 60),
        (3, 20),
        (3, 70),
        (4, 19),
        (5, 30),
        (15, 90),
        (7, None),
    ]
    users = make_dataframe(
        spark, "user_info", [{"user_id": user, "age": age} for user, age in user_ages]
    )
    scored_rows = collect_sorted_rows(
        infer_membership(visits, users, f"{tmp_path}/model")
    )
    assert [row[:2] for row in scored_rows] == [
        (5, True),
        (7, None),
        (9, None),
        (15, False),
    ]
    assert len({row[2] for row in scored_rows}) == 1 and scored_rows[0][2] > 0.5


def test_searches_are_routed_on_held_out_days(spark, large_tables):
    routed_searches = collect_sorted_rows(
        predictions.search_category_model(spark, large_tables)
    )
    assert (
        len({row[:3] for row in routed_searches}) == len(routed_searches)
        and min(row[1] for row in routed_searches) >= SPLIT_DATE
    )
    assert (
        np.mean([actual == predicted for *_, actual, predicted in routed_searches])
        >= 0.55
    )


def test_unseen_searches_route_by_terms_or_fall_back_to_most_frequent_category(
    spark, tmp_path
):
    examples = [
        ("green tea", 1),
        ("cheap shoes", 2),
        ("shoes", 2),
        ("cheap shoes", 2),
        ("cheap tea", 1),
    ]
    train_df = spark.createDataFrame(
        pd.DataFrame(examples, columns=["keyword", "next_category_id"])
    )
    term_weights = search_routing.train(train_df, f"{tmp_path}/model")
    searches = spark.sql(
        "SELECT explode(array('tea, cheap', 'kettle', '?')) AS keyword"
    )
    assert collect_sorted_rows(search_routing.route(searches, term_weights)) == [
        ("?", 2),
        ("kettle", 2),
        ("tea, cheap", 1),
    ]


def test_term_weights_include_rare_categories(spark, tmp_path):
    train_df = spark.range(199).selectExpr(
        "'tea' AS keyword", "if(id = 0, 2, 1) AS next_category_id"
    )
    assert ("tea", 2, 0.005) in collect_sorted_rows(
        search_routing.train(train_df, f"{tmp_path}/model")
    )


def test_affinity_includes_categories_far_apart_in_user_history(spark):
    long_history_clicks = [
        make_action(step, user=1, click=100 - step) for step in range(30)
    ]
    popular_category_clicks = [make_action(user=user, click=500) for user in (3, 4, 5)]
    history = user_interests(
        make_dataframe(
            spark,
            "user_visits",
            [
                *long_history_clicks,
                *popular_category_clicks,
                make_action(user=2, click=100),
            ],
        )
    )
    recommendations = collect_sorted_rows(
        Recommender(history, length=30).by_affinity().where("user_id = 2")
    )
    assert [category for *_, category in recommendations] == [*range(99, 70, -1), 500]


def test_recommendations_exclude_seen_categories_and_beat_popularity_baseline(
    spark, large_tables, capsys
):
    query = f"""
        SELECT user_id, category_id, min(ts) < '{SPLIT_DATE}' AS known FROM {sql.interactions(sql.VALID_TIME_VISITS)}
        WHERE user_id IS NOT NULL GROUP BY ALL"""
    interests = query_to_pandas(large_tables, query).values.tolist()
    train_pairs = {
        (user, category) for user, category, is_known in interests if is_known
    }
    held_out_pairs = {
        (user, category) for user, category, is_known in interests if not is_known
    }
    user_counts = Counter(category for _, category in train_pairs)
    popular_categories = sorted(
        user_counts, key=lambda category: (-user_counts[category], category)
    )
    baseline_by_user = {
        user: [c for c in popular_categories if (user, c) not in train_pairs][:10]
        for user in {user for user, _ in train_pairs}
    }
    baseline_hits = sum(
        (user, category) in held_out_pairs
        for user, categories in baseline_by_user.items()
        for category in categories
    )

    rows = collect_sorted_rows(
        predictions.category_recommendations(spark, large_tables)
    )
    assert [row[:2] for row in rows] == [
        (user, n + 1)
        for user in sorted(baseline_by_user)
        for n in range(len(baseline_by_user[user]))
    ]
    recommended_pairs = {(user, category) for user, _, category in rows}
    assert len(recommended_pairs) == len(rows) and not recommended_pairs & train_pairs
    assert len(recommended_pairs & held_out_pairs) > 1.15 * baseline_hits
    assert (
        f"{len(recommended_pairs & held_out_pairs)}, against {baseline_hits} "
        in capsys.readouterr().out
    )


def test_recommends_all_unseen_categories_in_a_small_catalogue(spark):
    rows = [
        make_action(user=1, order="1,2,0"),
        make_action(user=2, click=1),
        make_action(user=None, click=9),
    ]
    recommendations = Recommender(
        user_interests(make_dataframe(spark, "user_visits", rows))
    ).by_affinity()
    assert collect_sorted_rows(recommendations) == [(2, 1, 0), (2, 2, 2)]


def test_segments_converge_match_reference_and_are_independent_of_partitioning(
    spark, medium_tables
):
    visits = load_table(spark, medium_tables, "user_visits")
    segmentation = segment_users(visits)
    rows = collect_sorted_rows(segmentation.members)
    members = pd.DataFrame(rows, columns=segmentation.members.columns).set_index(
        "user_id"
    )

    clicks = query_to_pandas(
        medium_tables,
        "FROM user_visits WHERE click_category_id <> 0 AND user_id IS NOT NULL",
    )
    vectors = pd.crosstab(clicks.user_id, clicks.click_category_id, normalize="index")
    centroids = vectors.groupby(members.segment).mean()
    distances = np.linalg.norm(vectors.values[:, None] - centroids.values, axis=2)
    assigned_centroid_distances = np.linalg.norm(
        vectors - centroids.loc[members.segment].values, axis=1
    )
    assert np.allclose(members.distance, assigned_centroid_distances, atol=1e-4)
    assert np.mean(members.distance <= distances.min(axis=1) + 1e-4) >= 0.99
    assert (members.distance**2).sum() <= 0.93 * (
        (vectors - vectors.mean()) ** 2
    ).values.sum()
    assert (
        dict(collect_sorted_rows(segmentation.centres.select("segment", "size")))
        == members.segment.value_counts().to_dict()
    )
    assert [
        row[:3]
        for row in collect_sorted_rows(segment_users(visits.repartition(3)).members)
    ] == [row[:3] for row in rows]


def test_users_with_same_category_distribution_share_a_segment_regardless_of_click_count(
    spark,
):
    clicks_by_user = {
        1: [5],
        2: [5] * 40,
        3: [-1, 0, None],
        4: [-1, -1],
        None: [5, -1],
        6: [0],
    }
    rows = [
        make_action(user=user, click=category)
        for user, categories in clicks_by_user.items()
        for category in categories
    ]
    members = collect_sorted_rows(
        segment_users(make_dataframe(spark, "user_visits", rows)).members
    )
    assert members == [(1, 1, 2, 0.0), (2, 40, 2, 0.0), (3, 1, 1, 0.0), (4, 2, 1, 0.0)]


def test_segmentation_raises_if_it_does_not_converge(spark):
    with pytest.raises(RuntimeError, match="did not settle in 1 passes"):
        segment_users(
            make_dataframe(spark, "user_visits", [make_action(click=1)]),
            settled_share=1.1,
            max_passes=1,
        )


def test_forecast_captures_daily_peak_without_leaking_future_data(spark):
    noon, day = 12 * 3600, 86_400
    past_clicks = [make_action(noon - day, click=1)] * 48 + [
        make_action(-2 * day, click=2),
        make_action(-1, click=3, action_time="late"),
    ]
    future_clicks = [make_action(0, click=1)] * 500 + [
        make_action(0, click=4),
        make_action(day, click=1),
    ]
    without_future, with_future = (
        collect_sorted_rows(
            forecast_clicks(
                make_dataframe(spark, "user_visits", rows),
                "2017-10-15",
                "2017-10-16",
                days=1,
            )
        )
        for rows in (past_clicks, past_clicks + future_clicks)
    )
    assert [(row[0], row[2]) for row in with_future] == [(1, 500)] + [(1, 0)] * 23
    predicted_clicks = [row[3] for row in with_future]
    assert predicted_clicks == [row[3] for row in without_future]
    assert np.argmax(predicted_clicks) == 12 and sum(predicted_clicks) == pytest.approx(
        48
    )


def test_forecast_beats_mean_baseline(spark, large_tables):
    query = f"""
        SELECT click_category_id, date_trunc('hour', ts), count(*) FROM {sql.VALID_TIME_VISITS}
        WHERE click_category_id <> 0 AND ts >= '{FIRST_LOG_DATE}' GROUP BY ALL"""
    counts = {
        (category, hour): clicks
        for category, hour, clicks in query_to_pandas(large_tables, query).values
    }
    means = Counter()
    for (category, hour), clicks in counts.items():
        if hour < pd.Timestamp(SPLIT_DATE):
            means[category] += clicks / 408

    rows = collect_sorted_rows(predictions.hourly_click_forecast(spark, large_tables))
    assert len({row[:2] for row in rows}) == len(rows) == 96 * len(means)
    assert all(
        actual == counts.get((category, hour), 0) and predicted >= 0
        for category, hour, actual, predicted in rows
    )
    squared_error = sum((actual - predicted) ** 2 for *_, actual, predicted in rows)
    assert squared_error <= 0.8 * sum(
        (actual - means[category]) ** 2 for category, _, actual, _ in rows
    )


def test_nearest_products_recover_synthetic_clusters_with_high_recall(spark):
    rng = random.Random(4)
    rows = [
        make_action(
            step,
            f"s{session}",
            click_product_id=100 * (1 + session % 40) + rng.randrange(25),
        )
        for session in range(800)
        for step in range(8)
    ]
    rows.append(make_action(0, "alone", click_product_id=7))
    vectors = materialize(learn_vectors(make_dataframe(spark, "user_visits", rows)))
    ids, matrix = map(np.array, zip(*collect_sorted_rows(vectors)))
    similarities = matrix @ matrix.T - 3 * np.eye(len(ids))
    exact_pairs = {
        (ids[row], ids[neighbour])
        for row in range(len(ids))
        for neighbour in np.argsort(-similarities[row])[:10]
    }

    neighbours = collect_sorted_rows(
        nearest_products(vectors, orderings=2, block_rows=32)
    )
    assert [row[:2] for row in neighbours] == [
        (product, rank) for product in ids for rank in range(1, 11)
    ]
    assert (
        np.mean(
            [
                (product, neighbour) in exact_pairs
                for product, _, neighbour, _ in neighbours
            ]
        )
        >= 0.99
    )
    assert (
        np.mean(
            [
                product // 100 == neighbour // 100
                for product, _, neighbour, _ in neighbours
            ]
        )
        >= 0.95
    )

    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        retrained_vectors = learn_vectors(
            make_dataframe(spark, "user_visits", rows[::-1]).repartition(5)
        )
        assert (
            collect_sorted_rows(
                nearest_products(retrained_vectors, orderings=2, block_rows=32)
            )
            == neighbours
        )


def test_nearest_products_have_high_recall_on_the_largest_catalogue(
    spark, large_tables
):
    vectors = materialize(learn_vectors(load_table(spark, large_tables, "user_visits")))
    ids, matrix = map(np.array, zip(*collect_sorted_rows(vectors)))
    sample_indices = np.flatnonzero(ids % 40 == 0)
    top_10_thresholds = dict(
        zip(
            ids[sample_indices],
            np.partition(matrix[sample_indices] @ matrix.T, -11, axis=1)[:, -11].clip(
                max=1
            ),
        )
    )
    neighbours = collect_sorted_rows(
        nearest_products(vectors).where("product_id % 40 = 0")
    )
    assert len(neighbours) == 10 * len(sample_indices)
    assert (
        np.mean(
            [
                similarity >= top_10_thresholds[product]
                for product, _, _, similarity in neighbours
            ]
        )
        >= 0.97
    )


@pytest.mark.parametrize(("count", "vocabulary"), [(90, 25), (900, 25), (900, 400)])
def test_synthetic_topics_are_recovered_and_assigned_to_all_messages_with_words(
    spark, count, vocabulary
):
    rng = random.Random(5)
    # Each synthetic message has one shared word and eight words from one of three topic vocabularies.
    texts = [
        "The " + " ".join(f"s{n % 3}w{rng.randrange(vocabulary)}," for _ in range(8))
        for n in range(count)
    ]
    texts += [None, "?", "the ?", "unheard"]
    messages = make_dataframe(
        spark,
        "text_messages",
        [make_message(n, 0, text) for n, text in enumerate(texts)],
    )
    *assignments, null_text_row, no_words_row, common_word_row, rare_word_row = (
        collect_sorted_rows(assign_topics(messages, topics=3))
    )
    assert (
        null_text_row[1:] == no_words_row[1:] == (None, None, None)
        and None not in common_word_row + rare_word_row
    )
    assert (
        np.mean([words.count(f"s{n % 3}w") >= 9 for n, _, _, words in assignments])
        >= 0.95
    )
