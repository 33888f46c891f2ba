"""Reproducible random samples of order lines, with simulated returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, min_by, when

from salesloom.functions.draws import random_sort_key, uniform
from salesloom.functions.money import apply_discount, round_to_cents
from salesloom.plans.returns import with_returned_flag
from salesloom.sources.star import Source, open_star

DAYS_TO_RETURN = 7


def returns_line_sample(
    spark: SparkSession, source: Source, *, share: float = 1 / 8, seed: int = 0
) -> DataFrame:
    """Sample a fraction of the lines with a matching order and compute each line's full refund.

    Lines are sampled independently. For a given seed, the sample does not depend on file layout.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"share must be from 0 to 1, not {share}")
    star = open_star(spark, source)
    refund = round_to_cents("net_price").alias("return_amount")
    return (
        star.lines.filter(uniform("line_item_id", seed) < share)
        .join(star.orders, "order_id")
        .select("line_item_id", "order_id", "order_date", "quantity", refund)
    )


def returns_category_sample(
    spark: SparkSession, source: Source, *, seed: int = 0
) -> DataFrame:
    """Sample one line per category and simulate a single-unit return if it has no return yet.

    The line with the lowest random sort key is selected. Sampling per product first means only
    one line per product needs a category lookup.
    """
    star = open_star(spark, source)
    sort_key = random_sort_key("line_item_id", (seed, "category"))
    lines = star.lines.join(star.orders, "order_id").withColumn("ticket", sort_key)
    product_samples = _sample_line_per_group(lines, "product_id").join(
        star.products, "product_id"
    )
    category_samples = _sample_line_per_group(product_samples, "category_id")
    has_no_return = ~col("already_returned")
    return with_returned_flag(star, category_samples, "already_returned").select(
        "category_id",
        "line_item_id",
        "already_returned",
        when(has_no_return, date_add("order_date", DAYS_TO_RETURN)).alias(
            "return_date"
        ),
        when(has_no_return, round_to_cents(apply_discount(col("unit_price")))).alias(
            "return_amount"
        ),
    )


def _sample_line_per_group(lines: DataFrame, group_col: str) -> DataFrame:
    columns = ("ticket", "line_item_id", "order_date", "unit_price", "discount")
    return lines.groupBy(group_col).agg(
        *(min_by(name, "ticket").alias(name) for name in columns)
    )
