"""Logistic regression on the columns of a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REGULARIZATION = 1e-3


def predict_probability(
    train_df: DataFrame, test_df: DataFrame, features: Sequence[Column], label_col: str
) -> DataFrame:
    """Fit on `train_df` and add to `test_df` the `probability` that the boolean `label_col` is true.

    Null features are imputed as 0. If the training data has fewer than two classes, every row gets the
    Laplace-smoothed positive rate. `train_df` is scanned twice, so it should be materialized.
    """
    num_examples, num_positives = train_df.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    if num_positives in (0, num_examples):
        return test_df.withColumn(
            "probability", F.lit((num_positives + 1) / (num_examples + 2))
        )
    feature_cols = [
        F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features
    ]
    vectors_df = train_df.select(
        array_to_vector(F.array(*feature_cols)).alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=REGULARIZATION, tol=1e-5).fit(vectors_df)
    # Score with a column expression so it runs in codegen and the model need not be shipped to the executors.
    terms = (
        col * float(weight)
        for col, weight in zip(feature_cols, model.coefficients.toArray(), strict=True)
    )
    return test_df.withColumn(
        "probability", 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    )
