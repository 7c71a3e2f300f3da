"""Predict from a session's early activity whether it will lead to a payment."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_or,
    col,
    count,
    count_if,
    expr,
    log1p,
    unix_seconds,
    when,
    zeroifnull,
)

from shoptide.functions.times import SECONDS_PER_MINUTE, instant
from shoptide.models.classifier import train_and_score
from shoptide.operators.skew import lookup_join
from shoptide.operators.visits import (
    clicked_id,
    has_list_id,
    filter_valid_sessions,
    normalized_keyword,
)
from shoptide.workspace import materialize


def early_session_features(
    visits: DataFrame, window_seconds: int = 2 * SECONDS_PER_MINUTE
) -> DataFrame:
    """Return each session's ``start``, ``features`` from its first ``window_seconds``, and ``paid_later`` label."""
    actions = filter_valid_sessions(visits).select(
        "session_id",
        "second",
        clicked_id().alias("category_id"),
        normalized_keyword().isNotNull().alias("searched"),
        has_list_id("order_category_ids").alias("ordered"),
        has_list_id("pay_category_ids").alias("paid"),
    )
    session_starts = materialize(
        actions.groupBy("session_id").agg(F.min("second").alias("start"))
    )
    elapsed_fraction = (col("second") - col("start")) / window_seconds
    in_window = elapsed_fraction <= 1

    def when_in_window(value: Column) -> Column:
        return when(in_window, value)

    # The window has few distinct categories, so count them with a bitmap of their hashes to avoid another shuffle.
    category_bit = expr(
        "if(category_id is null, 0, shiftleft(1L, int(pmod(xxhash64(category_id), 64))))"
    )
    has_order = bool_or(when_in_window(col("ordered")))
    has_payment = bool_or(when_in_window(col("paid")))
    features = [
        log1p(count_if(in_window)),
        log1p(count(when_in_window(col("category_id")))),
        log1p(bit_count(bit_or(when_in_window(category_bit)))),
        log1p(count_if(when_in_window(col("searched")))),
        F.max(when_in_window(elapsed_fraction)),
        zeroifnull(F.max(when_in_window(when(col("ordered"), elapsed_fraction)))),
        has_order.cast("double"),
        has_payment.cast("double"),
        (has_order & ~has_payment).cast("double"),
    ]
    return (
        lookup_join(actions, session_starts, ["session_id"])
        .groupBy("session_id", "start")
        .agg(
            bool_or(col("paid") & ~in_window).alias("paid_later"),
            array(*features).alias("features"),
        )
        .withColumn("features", array_to_vector("features"))
    )


def predict_payments(visits: DataFrame, split_date: str, model_path: str) -> DataFrame:
    """Train on sessions that start before ``split_date`` and score the rest with a payment ``probability``."""
    sessions = materialize(early_session_features(visits))
    is_train = col("start") < unix_seconds(instant(split_date))
    estimator = LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4)
    scored = train_and_score(
        estimator,
        sessions.filter(is_train),
        sessions.filter(~is_train),
        "paid_later",
        model_path,
    )
    return scored.drop("start")
