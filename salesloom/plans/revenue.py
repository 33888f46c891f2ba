"""Aggregate order lines to the grains used by reports.

Order lines are the largest table, so they are pre-aggregated before shuffles and joins. At the
order grain, counting orders needs no distinct count. Skewed customer, rep and product keys are
reduced to a single row before the dimension join.

``gross`` is quantity times price. ``net`` is gross minus the discount. A line with a null discount
has a null net, which sums ignore; a sum of only such lines is null. All statuses are included.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from salesloom.functions.dates import year_and_month
from salesloom.functions.money import gross_sum
from salesloom.operators.joins import in_key_range
from salesloom.sources.star import Star, reusable


def _with_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    totals = lines.groupBy("order_id").agg(
        count("*").alias("line_count"),
        gross_sum("total_price").alias("gross"),
        F.sum("net_price").alias("net"),
    )
    return orders.join(totals, "order_id", "left")


@reusable
def all_order_totals(star: Star) -> DataFrame:
    """Return every order with ``line_count``, ``gross`` and ``net`` (null if it has no lines)."""
    return _with_totals(star.orders, star.lines)


def order_totals(star: Star, where: Column | None = None) -> DataFrame:
    """Return totals for orders matching ``where``, reading only lines in their order ID range."""
    if where is None:
        return all_order_totals(star)
    if all_order_totals.__name__ in star.stored:
        return all_order_totals(star).filter(where)
    orders = star.orders.filter(where)
    return _with_totals(orders, star.lines.filter(in_key_range(orders, "order_id")))


def orders_with_lines(star: Star, where: Column | None = None) -> DataFrame:
    """Return ``order_totals``, excluding orders with no lines."""
    return order_totals(star, where).filter(col("line_count").isNotNull())


def aggregate_orders(orders: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum order totals by ``keys`` and add ``order_count``."""
    sums = [F.sum(name).alias(name) for name in ("line_count", "gross", "net")]
    return orders.groupBy(*keys).agg(count("*").alias("order_count"), *sums)


def roll_up(totals: DataFrame, *keys: str) -> DataFrame:
    """Roll up the output of ``aggregate_orders`` to a coarser grain."""
    sums = [
        F.sum(name).alias(name)
        for name in ("order_count", "line_count", "gross", "net")
    ]
    return totals.groupBy(*keys).agg(*sums)


@reusable
def customer_revenue(star: Star) -> DataFrame:
    """Return all-time totals per ``customer_id`` with order lines, including unknown customers."""
    return aggregate_orders(orders_with_lines(star), "customer_id")


@reusable
def region_month_revenue(star: Star) -> DataFrame:
    """Aggregate orders in the calendar range by customer ``region_id``, ``year`` and ``month``."""
    orders = orders_with_lines(star).filter(star.calendar.holds("order_date"))
    orders_with_region = orders.join(star.customers, "customer_id")
    return aggregate_orders(
        orders_with_region, "region_id", *year_and_month("order_date")
    )


@reusable
def country_month_revenue(star: Star) -> DataFrame:
    """Aggregate orders in the calendar range by customer ``country``, ``year`` and ``month``."""
    revenue_with_country = region_month_revenue(star).join(star.regions, "region_id")
    return roll_up(revenue_with_country, "country", "year", "month")


@reusable
def product_revenue(star: Star) -> DataFrame:
    """Sum ``net`` and the units contributing to it (``net_units``) per ordered ``product_id``."""
    has_net = col("discount").isNotNull()
    return star.lines.groupBy("product_id").agg(
        F.sum("net_price").alias("net"),
        F.sum(when(has_net, col("quantity"))).alias("net_units"),
    )
