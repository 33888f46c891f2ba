"""Predict the probability that an order line is returned."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    lit,
    log,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from salesloom.models.classifier import fit_probability_column
from salesloom.sources.scratch import materialized
from salesloom.sources.star import Source, Star, open_star

SLOW_SHIPPING_DAYS = 14
HIGH_DISCOUNT = 0.1
# Pseudo-count for additive smoothing. Per-key return rates are smoothed towards the overall rate,
# and the overall rate towards PRIOR_RETURN_RATE.
PRIOR_LINES = 30
PRIOR_RETURN_RATE = 0.1
TARGET_ENCODED_KEYS = ("category_id", "product_id", "customer_id")
NUM_FOLDS = 8


def return_risk_model(
    spark: SparkSession, source: Source, *, as_of: date | None = None
) -> DataFrame:
    """Score the last twelve months of order lines, which are held out from training.

    The model is trained on all earlier lines. Features are the return rates of the line's category,
    product and customer, plus shipping and discount flags. Rates are computed out of fold to avoid
    target leakage. To account for censoring, a line that has not been returned yet is weighted by
    the fraction of returns expected to have occurred by its age.
    """
    star = open_star(spark, source)
    cutoff = star.cutoff(as_of, 12)
    is_train = col("order_date") < cutoff
    label = when(is_train, col("was_returned"))
    lines = materialized(_get_labelled_lines(star, cutoff, is_train))

    delays = lines.filter(label).withColumn(
        "days", datediff("first_return", "order_date")
    )
    half_life = max([1, *delays.approxQuantile("days", [0.5], relativeError=1e-4)])
    label_maturity = 1 - F.pow(0.5, datediff(cutoff, "order_date") / half_life)
    weight = when(label, 1.0).when(is_train, label_maturity)
    lines = lines.withColumns({"came_back": label, "weight": weight})
    overall_rate = lines.agg(
        _smoothed_rate(*_return_aggregates(), PRIOR_RETURN_RATE)
    ).first()[0]
    # Label and weight derive from other columns, so drop them rather than shuffle and store them.
    features_df = _with_target_encodings(lines, overall_rate).drop(
        "first_return", "came_back", "weight"
    )
    features_df = materialized(features_df)
    probability = fit_probability_column(
        features_df, _feature_columns(), label, prior=lit(overall_rate), weight=weight
    )
    return features_df.filter(~is_train).select(
        "line_item_id", "was_returned", probability.alias("return_probability")
    )


def _get_labelled_lines(star: Star, cutoff: Column, is_train: Column) -> DataFrame:
    """Return each line's model inputs and label. ``line_item_id`` is null for training lines."""
    # For training lines, only count returns observed before the cutoff.
    is_observed = ~is_train | (col("first_return") < cutoff)
    fold = when(is_train, pmod(xxhash64("order_id"), lit(NUM_FOLDS))).otherwise(
        NUM_FOLDS
    )
    returns = star.returns.groupBy("line_item_id").agg(
        F.min("return_date").alias("first_return")
    )
    return (
        star.lines.join(returns, "line_item_id", "left")
        .join(star.orders.hint("merge"), "order_id")
        .join(star.products, "product_id", "left")
        .select(
            when(~is_train, col("line_item_id")).alias("line_item_id"),
            "order_date",
            "first_return",
            *TARGET_ENCODED_KEYS,
            fold.alias("fold"),
            (col("first_return").isNotNull() & is_observed).alias("was_returned"),
            *(flag.alias(name) for name, flag in _flag_columns().items()),
        )
    )


def _return_aggregates() -> tuple[Column, Column]:
    return count_if("came_back").alias("returned"), zeroifnull(F.sum("weight")).alias(
        "lines"
    )


def _smoothed_rate(returned: Column, lines: Column, prior_rate: float) -> Column:
    return (returned + PRIOR_LINES * prior_rate) / (lines + PRIOR_LINES)


def _with_target_encodings(lines: DataFrame, overall_rate: float) -> DataFrame:
    """Replace each target-encoded key with its ``<key>_risk`` column and drop ``fold``."""
    category_key, *high_cardinality_keys = TARGET_ENCODED_KEYS
    features_df = lines
    for key in high_cardinality_keys:
        encodings = _compute_target_encoding(lines, key, overall_rate).hint("merge")
        features_df = features_df.join(encodings, [key, "fold"], "left").drop(key)
    # Materialize the category encodings so Spark knows they are small before shuffling the lines.
    encodings = materialized(
        _compute_target_encoding(lines, category_key, overall_rate)
    )
    return features_df.join(encodings, [category_key, "fold"], "left").drop(
        category_key, "fold"
    )


def _compute_target_encoding(
    lines: DataFrame, key: str, overall_rate: float
) -> DataFrame:
    """Compute the log ratio of the out-of-fold return rate to ``overall_rate`` per key and fold."""
    by_key = Window.partitionBy(key)
    out_of_fold = (
        F.sum(name).over(by_key) - col(name) for name in ("returned", "lines")
    )
    risk = log(_smoothed_rate(*out_of_fold, overall_rate) / overall_rate).alias(
        f"{key}_risk"
    )
    return (
        lines.groupBy(key, "fold").agg(*_return_aggregates()).select(key, "fold", risk)
    )


def _flag_columns() -> dict[str, Column]:
    shipping_days = datediff("shipping_date", "order_date")
    return {
        "not_shipped": shipping_days.isNull(),
        "shipped_slowly": shipping_days > SLOW_SHIPPING_DAYS,
        "highly_discounted": col("discount") >= HIGH_DISCOUNT,
    }


def _feature_columns() -> dict[str, Column]:
    return {
        name: col(name)
        for name in (*_flag_columns(), *(f"{key}_risk" for key in TARGET_ENCODED_KEYS))
    }
