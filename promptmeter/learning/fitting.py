"""MLlib estimator wrappers that handle empty and single-class training sets."""

from __future__ import annotations

import json

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    exp,
    expr,
    from_json,
    lit,
    transform,
    unwrap_udt,
)

from promptmeter.sources.scratch import measure

_SEED = 7


def with_probability(
    df: DataFrame,
    train_df: DataFrame,
    label_col: str,
    output_col: str,
    **params: object,
) -> DataFrame:
    """Fit a logistic regression on `train_df` and add the predicted probability to `df` as `output_col`.

    The model predicts the boolean `label_col` from `features`. If the training set does not contain both classes,
    every row gets the Laplace-smoothed positive rate.
    """
    labeled_df = train_df.select(
        "features", col(label_col).cast("double").alias("label")
    )
    train_set = measure(labeled_df, positives=expr("count_if(label > 0)"))
    positive_count = train_set.metrics["positives"]
    if not 0 < positive_count < train_set.rows:
        return df.withColumn(
            output_col, lit((positive_count + 1) / (train_set.rows + 2))
        )
    return df.withColumn(
        output_col, _probability_expr(LogisticRegression(**params).fit(train_set.table))
    )


def _probability_expr(model: LogisticRegressionModel) -> Column:
    """Build a column expression that computes the model's predicted probability from `features`.

    `model.transform` serializes the session to the executors, which fails in Spark 4.1 once metrics have been observed.
    """
    weights = from_json(
        lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    vector = unwrap_udt("features")
    terms = transform(
        vector["values"],
        lambda value, i: value * weights[coalesce(vector["indices"][i], i)],
    )
    margin = aggregate(terms, lit(model.intercept), lambda acc, term: acc + term)
    return 1 / (1 + exp(-margin))


def with_cluster(df: DataFrame, output_col: str, k: int, **params: object) -> DataFrame:
    """Run k-means on `features` and add the cluster id as `output_col`. Identical features get the same cluster."""
    if df.isEmpty():
        return df.withColumn(output_col, lit(0))
    return (
        KMeans(k=k, seed=_SEED, predictionCol=output_col, **params)
        .fit(df)
        .transform(df)
    )
