"""Reports that train models on the shop's tables and print evaluation metrics where available."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds

from shoptide.functions.times import format_epoch_second, instant
from shoptide.models import search_routing
from shoptide.models.age_cohort import infer_membership
from shoptide.models.classifier import area_under_roc
from shoptide.models.click_forecast import relative_squared_error, forecast_clicks
from shoptide.models.product_vectors import learn_vectors, nearest_products
from shoptide.models.recommendations import Recommender, count_hits, user_interests
from shoptide.models.segments import segment_users
from shoptide.models.session_payment import predict_payments
from shoptide.models.topics import assign_topics
from shoptide.operators.search import searches_with_next_click
from shoptide.plans.periods import FIRST_LOG_DATE, SPLIT_DATE
from shoptide.sinks.console import print_metric
from shoptide.sinks.tables import write_table
from shoptide.sources.tables import load_table
from shoptide.workspace import materialize, run_folder


def session_payment_model(
    spark: SparkSession, data_dir: str, split_date: str = SPLIT_DATE
) -> DataFrame:
    """Predict from a session's first two minutes whether a payment will follow."""
    visits = load_table(spark, data_dir, "user_visits")
    predictions = predict_payments(
        visits, split_date, run_folder(spark, "session_payment_model")
    )
    print_metric(
        "Area under the ROC curve on held-out sessions",
        area_under_roc(predictions, "paid_later"),
    )
    return predictions


def age_cohort_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict age cohort membership from browsing behaviour for users whose age is unknown."""
    visits = load_table(spark, data_dir, "user_visits")
    users = load_table(spark, data_dir, "user_info")
    predictions = infer_membership(visits, users, run_folder(spark, "age_cohort_model"))
    print_metric(
        "Area under the ROC curve on held-out users",
        area_under_roc(predictions, "in_cohort"),
    )
    return predictions


def search_category_model(
    spark: SparkSession, data_dir: str, split_date: str = SPLIT_DATE
) -> DataFrame:
    """Predict the category clicked after a search query, for use in search routing."""
    examples = materialize(
        searches_with_next_click(load_table(spark, data_dir, "user_visits"))
    )
    is_train = col("second") < unix_seconds(instant(split_date))
    model = search_routing.train(
        examples.filter(is_train), run_folder(spark, "search_routing_model")
    )
    predictions = search_routing.route(examples.filter(~is_train), model)
    print_metric("Accuracy on held-out searches", search_routing.accuracy(predictions))
    action_time = format_epoch_second(col("second")).alias("action_time")
    return predictions.select(
        "session_id",
        action_time,
        "keyword",
        "next_category_id",
        "predicted_category_id",
    )


def category_recommendations(
    spark: SparkSession, data_dir: str, split_date: str = SPLIT_DATE
) -> DataFrame:
    """Recommend ten categories per user, excluding those the user has already interacted with."""
    interests = materialize(user_interests(load_table(spark, data_dir, "user_visits")))
    split_time = unix_seconds(instant(split_date))
    recommender = Recommender(interests.filter(col("first") < split_time))
    recommendations = materialize(recommender.by_affinity())

    holdout = interests.filter(col("first") >= split_time)
    hits = count_hits(recommendations, holdout)
    baseline_hits = count_hits(recommender.by_popularity(), holdout)
    print(
        f"Recommendations taken up from {split_date} on: {hits}, against {baseline_hits} by popularity alone"
    )
    return recommendations


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight segments by their category click distribution, and save the centroids."""
    segmentation = segment_users(load_table(spark, data_dir, "user_visits"))
    write_table(segmentation.centres, run_folder(spark, "segment_centres"))
    return segmentation.members


def hourly_click_forecast(
    spark: SparkSession,
    data_dir: str,
    first_date: str = FIRST_LOG_DATE,
    split_date: str = SPLIT_DATE,
) -> DataFrame:
    """Forecast each category's clicks per hour for the next four days."""
    forecasts = forecast_clicks(
        load_table(spark, data_dir, "user_visits"), first_date, split_date
    )
    print_metric(
        "Squared error as a share of the constant forecast's",
        relative_squared_error(forecasts),
    )
    return forecasts.drop("mean_clicks")


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train product embeddings on session click sequences and return each product's ten nearest neighbours."""
    return nearest_products(learn_vectors(load_table(spark, data_dir, "user_visits")))


def message_topics(spark: SparkSession, data_dir: str, topics: int = 12) -> DataFrame:
    """Fit a topic model to the text messages and return each message's topic with its top terms."""
    return assign_topics(load_table(spark, data_dir, "text_messages"), topics)
