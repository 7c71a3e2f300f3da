"""Predict whether a user belongs to an age cohort from the categories they click."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, collect_set, lit, pmod, xxhash64

from shoptide.models.classifier import train_and_score
from shoptide.operators.cohorts import AgeRange
from shoptide.operators.visits import filter_clicks, filter_identified_users
from shoptide.workspace import materialize

_NUM_FEATURES = 2**14
_CATEGORY_HASH_BUCKETS = 2**17


def browsing_features(visits: DataFrame) -> DataFrame:
    """Build a hashed category vector for each user with clicks, L2-normalized so that heavy users don't dominate.

    Feature hashing also bounds the size of the set collected per user and avoids building a vocabulary.
    """
    bucket = pmod(xxhash64("category_id"), lit(_CATEGORY_HASH_BUCKETS))
    buckets_df = (
        filter_clicks(filter_identified_users(visits))
        .groupBy("user_id")
        .agg(collect_set(bucket).alias("slots"))
    )
    hashed_df = HashingTF(
        inputCol="slots", outputCol="hashed", numFeatures=_NUM_FEATURES, binary=True
    ).transform(buckets_df)
    return (
        Normalizer(inputCol="hashed", outputCol="features")
        .transform(hashed_df)
        .select("user_id", "features")
    )


def infer_membership(
    visits: DataFrame,
    users: DataFrame,
    model_path: str,
    age_range: AgeRange = AgeRange(),
    holdout_modulus: int = 5,
) -> DataFrame:
    """Return the ``in_cohort`` label and predicted ``probability`` for holdout users and users of unknown age.

    Users whose id is divisible by ``holdout_modulus`` are held out. The other users of known age form the training set.
    """
    labels = users.groupBy("user_id").agg(
        bool_or(age_range.includes_user()).alias("in_cohort")
    )
    dataset = materialize(browsing_features(visits).join(labels, "user_id", "left"))
    is_training = col("in_cohort").isNotNull() & (col("user_id") % holdout_modulus != 0)
    # Standardization would inflate the weights of rarely clicked categories.
    estimator = LogisticRegression(
        regParam=0.002, standardization=False, maxIter=40, tol=1e-4
    )
    return train_and_score(
        estimator,
        dataset.filter(is_training),
        dataset.filter(~is_training),
        "in_cohort",
        model_path,
    )
