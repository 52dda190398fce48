"""Ridge regression with feature hashing, so model size is independent of vocabulary size."""

import math

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame


def with_hashed_terms(rows: DataFrame, terms: Column, num_features: int) -> DataFrame:
    """Add ``features``, a sparse binary vector indexed by the MurmurHash3 of each term."""
    hasher = HashingTF(
        inputCol="_terms", outputCol="features", numFeatures=num_features, binary=True
    )
    return hasher.transform(rows.withColumn("_terms", terms)).drop("_terms")


def fit_ridge(
    rows: DataFrame,
    target: Column,
    weight: Column,
    penalty: float,
    passes: int = 30,
    tolerance: float = 1e-5,
) -> LinearRegressionModel:
    """Fit a model on ``features``, minimising weighted squared error plus ``penalty`` times the squared L2 norm.

    The intercept is not regularised. Each iteration (up to ``passes``) aggregates the gradient on the executors,
    so the driver only holds model-sized vectors. Requires at least one row.
    """
    train_df = rows.select(
        "features", target.alias("label"), weight.cast("double").alias("weight")
    )
    weight_sum, weight_sq_sum, label_sum, label_sq_sum = train_df.selectExpr(
        "sum(weight)",
        "sum(weight * weight)",
        "sum(weight * label)",
        "sum(weight * label * label)",
    ).first()
    # Rescale the penalty: regParam is per unit of weight, and Spark divides it by the target's standard deviation.
    dof = weight_sum - weight_sq_sum / weight_sum
    label_std = (
        math.sqrt(max(label_sq_sum - label_sum**2 / weight_sum, 0) / dof)
        if dof > 0
        else 0
    )
    regression = LinearRegression(
        weightCol="weight",
        regParam=penalty * label_std / weight_sum,
        standardization=False,
        solver="l-bfgs",
        maxIter=passes,
        tol=tolerance,
    )
    return regression.fit(train_df)


def with_prediction(
    rows: DataFrame, model: LinearRegressionModel, output_col: str
) -> DataFrame:
    """Add the model's prediction for each row's ``features`` as ``output_col``, without a shuffle."""
    return model.transform(rows).withColumnRenamed(model.getPredictionCol(), output_col)
