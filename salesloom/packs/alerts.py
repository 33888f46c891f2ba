"""Alerts for categories, reps and customers whose metrics cross a threshold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from salesloom.functions.money import Number, decimal_literal, is_below
from salesloom.functions.ratios import percent, ratio
from salesloom.plans.quotas import line_weighted_quotas
from salesloom.plans.returns import return_weighted_units
from salesloom.plans.revenue import customer_revenue
from salesloom.sources.star import Source, open_star


def low_margin_or_high_return_categories(
    spark: SparkSession,
    source: Source,
    *,
    margin_below: Number = 50,
    returns_above: Number = 10
) -> DataFrame:
    """Return categories with a low average margin or a high return rate, both in percent.

    The margin is the mean of (price - cost) / price over lines with a non-zero price. Each line
    is counted once per return, or once if it has no returns.
    """
    star = open_star(spark, source)
    # Margins are summed as decimals so that the result does not depend on row order.
    # The weight's low precision preserves all 13 decimal places of the margin in their product.
    margin = try_divide(col("unit_price") - col("unit_cost"), col("unit_price"))
    weight = when(col("unit_price") != 0, col("line_count").cast("decimal(13,0)"))
    is_flagged = (col("avg_margin") < margin_below) | (
        col("return_rate") > returns_above
    )
    return (
        return_weighted_units(star, "product_id", "unit_price")
        .join(star.products, "product_id")
        .groupBy("category_id")
        .agg(
            percent(F.sum(margin * weight), F.sum(weight)).alias("avg_margin"),
            percent(F.sum("units_returned"), F.sum("units_sold")).alias("return_rate"),
        )
        .filter(is_flagged)
    )


def low_attainment_reps(
    spark: SparkSession,
    source: Source,
    *,
    min_revenue: Number = 1500,
    share_below: Number = 0.8
) -> DataFrame:
    """Return reps with at least ``min_revenue`` whose quota attainment is under ``share_below``.

    Quotas are counted once per order line.
    """
    revenue = col("revenue")
    return line_weighted_quotas(open_star(spark, source)).filter(
        (revenue >= decimal_literal(min_revenue))
        & is_below(revenue, decimal_literal(share_below) * col("quota"))
    )


def frequent_low_value_customers(
    spark: SparkSession,
    source: Source,
    *,
    orders_above: int = 6,
    value_below: Number = 2200
) -> DataFrame:
    """Return customers with many orders but a low average line amount.

    ``avg_order_value`` is the mean gross amount per line, not per order.
    """
    star = open_star(spark, source)
    is_low_value = is_below(
        col("gross"), decimal_literal(value_below) * col("line_count")
    )
    return (
        customer_revenue(star)
        .filter((col("order_count") > orders_above) & is_low_value)
        .join(star.customers, "customer_id")
        .select(
            "customer_id",
            col("order_count").alias("total_orders"),
            ratio("gross", "line_count").alias("avg_order_value"),
        )
    )
