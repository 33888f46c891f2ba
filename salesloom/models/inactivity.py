"""Churn model: predict the probability that a customer stops ordering."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    datediff,
    explode,
    floor,
    greatest,
    lead,
    lit,
    log,
    log1p,
    sequence,
    when,
)

from salesloom.functions.dates import month_index
from salesloom.models.classifier import fit_probability_column
from salesloom.sources.scratch import materialized
from salesloom.sources.star import Source, Star, open_star

DAYS_PER_MONTH = 30.4
# The uncertainty of a churn label is multiplied by this factor for each period without orders.
UNCERTAINTY_PER_PERIOD = 0.2


def customer_inactivity_model(
    spark: SparkSession, source: Source, *, as_of: date | None = None, months: int = 6
) -> DataFrame:
    """Predict which customers place no orders on or after the cutoff, using only earlier orders.

    The model is trained on snapshots taken every ``months`` months before the cutoff, across the
    full history. Until labels are available, it falls back to a prior based on each customer's
    order rate. Recently inactive customers may still order again, so they get a lower weight.
    """
    if months < 1:
        raise ValueError(f"months must be at least 1, not {months}")
    star = open_star(spark, source)
    snapshots = materialized(
        _summarize_order_history(star, star.cutoff(as_of, months), months)
    )
    label = when(col("periods_back") > 0, ~col("ordered_again"))
    exposure = col("days_known") / (col("days_known") + months * DAYS_PER_MONTH)
    prior = F.pow(exposure, col("orders"))
    weight = when(label, 1 - F.pow(UNCERTAINTY_PER_PERIOD, "periods_back")).otherwise(
        1.0
    )
    probability = fit_probability_column(
        snapshots, _feature_columns(months), label, prior, weight
    )
    return snapshots.filter("periods_back = 0").select(
        "customer_id", "became_inactive", probability.alias("inactivity_probability")
    )


def _summarize_order_history(star: Star, cutoff: Column, months: int) -> DataFrame:
    """Snapshot each known customer's order history at the cutoff and each whole period before it.

    Period ``n`` holds the orders leading up to the snapshot date ``n`` periods before the cutoff.
    Orders on or after the cutoff get period -1 and only affect ``became_inactive``.
    """
    order_date = col("order_date")
    period = col("periods_back")
    months_back = month_index(cutoff) - month_index(order_date)
    whole_months = months_back - (order_date >= add_months(cutoff, -months_back)).cast(
        "int"
    )
    orders_by_period = (
        star.orders.groupBy(
            "customer_id", greatest(floor(whole_months / months), lit(-1))
        )
        .agg(count("*"), F.min(order_date), F.max(order_date))
        .toDF("customer_id", "periods_back", "placed", "first", "last")
        .join(star.customers, "customer_id", "left_semi")
    )
    by_customer = Window.partitionBy("customer_id")
    history_window = by_customer.orderBy(period.desc())
    next_period = coalesce(lead(period).over(history_window), lit(-1))
    snapshot_date = add_months(cutoff, (-months * col("snapshot")).cast("int"))
    last_two_periods = history_window.rowsBetween(-1, 0)
    return (
        orders_by_period.withColumns(
            {
                "orders": F.sum("placed").over(history_window),
                "first": F.min("first").over(history_window),
                "next_period": next_period,
                "became_inactive": F.min(period).over(by_customer) >= 0,
            }
        )
        .filter(period >= 0)
        .withColumn("snapshot", explode(sequence(col("next_period") + 1, period)))
        .select(
            "customer_id",
            col("snapshot").alias("periods_back"),
            "orders",
            when(col("snapshot") == period, col("placed")).alias("recent_orders"),
            datediff(snapshot_date, "last").alias("days_silent"),
            datediff(snapshot_date, "first").alias("days_known"),
            (col("next_period") >= 0).alias("ordered_again"),
            "became_inactive",
        )
        .withColumn("recent_orders", F.sum("recent_orders").over(last_two_periods))
    )


def _feature_columns(months: int) -> dict[str, Column]:
    count_columns = ("orders", "recent_orders", "days_silent", "days_known")
    inactive_fraction = col("days_silent") / col("days_known")
    # Negative log-likelihood of the gap since the last order for a still-active customer, with the
    # order rate estimated from their own orders only (BG/NBD model; Fader, Hardie and Lee, 2005).
    exposure = col("days_known") + months * DAYS_PER_MONTH
    neg_log_likelihood = col("orders") * log(exposure / (exposure - col("days_silent")))
    return {
        **{name: log1p(name) for name in count_columns},
        "orders_missed": log1p(col("orders") * inactive_fraction),
        "surprise": log1p(neg_log_likelihood),
    }
