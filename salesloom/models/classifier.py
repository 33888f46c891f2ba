"""Logistic regression on named feature expressions."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, lit, zeroifnull

REGULARISATION = 0.001
TOLERANCE = 1e-4
# Minority class size at which the fitted model and the prior have equal weight.
PRIOR_EXAMPLES = 5


def fit_probability_column(
    df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    prior: Column,
    weight: Column | float = 1.0,
) -> Column:
    """Train on rows with a non-null boolean ``label`` and return a probability expression.

    The expression can score any DataFrame with the same columns. Null features are treated as 0.
    The prediction is blended with ``prior``, giving the model more weight as the minority class
    grows. ``df`` is scanned several times, so materialize it first.
    """
    values = [zeroifnull(feature.cast("double")) for feature in features.values()]
    train_df = df.filter(label.isNotNull()).select(
        array_to_vector(array(*values)).alias("features"),
        label.cast("int").alias("label"),
        lit(weight).alias("weight"),
    )
    minority_count = min(
        train_df.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
    )
    model_weight = minority_count / (minority_count + PRIOR_EXAMPLES)
    if not model_weight:
        return prior
    regression = LogisticRegression(
        weightCol="weight", regParam=REGULARISATION, tol=TOLERANCE
    )
    model = regression.fit(train_df)
    # Round for reproducibility: the coefficients' last digits depend on task completion order.
    intercept, *coefs = (
        round(float(w), 6) for w in (model.intercept, *model.coefficients)
    )
    log_odds = sum((value * coef for value, coef in zip(values, coefs)), lit(intercept))
    return model_weight / (1 + exp(-log_odds)) + (1 - model_weight) * prior
