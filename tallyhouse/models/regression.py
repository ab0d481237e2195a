"""Linear models that are fitted by Spark ML and applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit

REG_PARAM = 1e-3


def fit_logistic_probability(
    training: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a logistic regression and return the probability that the boolean ``label_col`` is true.

    Returns a constant 0 or 1 if ``training`` does not contain both classes.
    """
    labels = {value for (value,) in training.select(label_col).distinct().collect()}
    if len(labels) < 2:
        return lit(float(True in labels))
    examples = training.select(
        assemble_features(features), col(label_col).cast("double").alias("label")
    )
    model = LogisticRegression(regParam=REG_PARAM, tol=1e-4).fit(examples)
    return 1 / (
        1 + exp(-linear_predictor(features, model.coefficients, model.intercept))
    )


def assemble_features(features: Sequence[Column]) -> Column:
    """Assemble feature columns into a Spark ML vector."""
    return array_to_vector(array(*features)).alias("features")


def linear_predictor(
    features: Sequence[Column], coefficients: Sequence[float], intercept: float
) -> Column:
    """Return the weighted sum of the features plus the intercept."""
    return sum(
        (feature * float(weight) for feature, weight in zip(features, coefficients)),
        lit(intercept),
    )
