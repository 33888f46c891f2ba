"""Aggregate returns to the order line grain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, zeroifnull

from salesloom.operators.joins import (
    left_join_where,
    bloom_might_contain,
    with_match_flag,
)
from salesloom.sources.star import Star, reusable


def with_returned_flag(star: Star, lines: DataFrame, flag_col: str) -> DataFrame:
    """Add the boolean column ``flag_col``, which is true for lines with at least one return."""
    returned_line_ids = star.returns.select("line_item_id").distinct()
    return with_match_flag(lines, "line_item_id", returned_line_ids, flag_col)


def return_weighted_units(star: Star, *keys: str) -> DataFrame:
    """Aggregate ``line_count``, ``units_sold`` and ``units_returned`` by the given line columns.

    A line counts once per return, or once if it has no returns. This matches the definition of
    the return KPIs; ``product_returns_corrected`` counts each line once.
    """
    stored = star.stored.get(units_per_price.__name__)
    if stored is not None and set(keys) <= set(stored.columns):
        measures = ("line_count", "units_sold", "units_returned")
        return stored.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in measures)
        )
    returns = star.returns.groupBy("line_item_id").agg(
        count("*").alias("return_count"), F.sum("quantity").alias("units_returned")
    )
    might_have_return = bloom_might_contain(star.returns, "line_item_id")
    weight = coalesce("return_count", lit(1))
    return (
        left_join_where(star.lines, returns, "line_item_id", might_have_return)
        .groupBy(*keys)
        .agg(
            F.sum(weight).alias("line_count"),
            F.sum(weight * col("quantity")).alias("units_sold"),
            F.sum(zeroifnull("units_returned")).alias("units_returned"),
        )
    )


@reusable
def units_per_price(star: Star) -> DataFrame:
    """Compute ``return_weighted_units`` per product and unit price.

    Once this result is materialized, coarser aggregates are rolled up from it.
    """
    return return_weighted_units(star, "product_id", "unit_price")
