"""Train, save and evaluate binary classifiers."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

_DEFAULT_PROBABILITY = 0.5


def train_and_score(
    estimator: LogisticRegression,
    train_df: DataFrame,
    inference_df: DataFrame,
    label_col: str,
    model_path: str,
) -> DataFrame:
    """Fit on ``train_df``, save the model, and add the saved model's ``probability`` to ``inference_df``.

    If the training set is empty, no model is saved and every row gets a probability of 0.5.
    """
    if train_df.isEmpty():
        return inference_df.drop("features").withColumn(
            "probability", lit(_DEFAULT_PROBABILITY)
        )
    labelled_df = train_df.select(
        "features", col(label_col).cast("double").alias("label")
    )
    estimator.setFamily("binomial").fit(labelled_df).save(model_path)
    return score(inference_df, model_path)


def score(df: DataFrame, model_path: str) -> DataFrame:
    """Replace ``features`` with the positive-class ``probability`` predicted by a saved model."""
    scored_df = LogisticRegressionModel.load(model_path).transform(df)
    return scored_df.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    ).drop("features")


def area_under_roc(scored_df: DataFrame, label_col: str) -> float | None:
    """Return the ROC AUC of ``probability`` on labelled rows, or ``None`` if either class is missing."""
    labelled_df = scored_df.select(
        "probability", col(label_col).cast("double").alias("label")
    ).dropna()
    if labelled_df.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled_df
    )
