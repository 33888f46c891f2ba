"""Order, customer and product aggregates of sales lines, shared by the summary and report tiers.

Totals are computed from the detail tier when it is published. Otherwise they are computed from the
star schema, aggregating before joining dimensions. Returns are left-joined on unique keys, so Spark
eliminates those joins when a query selects no return columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, col, count, lit

from salesloom.functions.money import GROSS_TOTAL_TYPE, cost_amount, gross_sum
from salesloom.functions.ratios import percent, ratio
from salesloom.layers.detail import base_returns, base_sales
from salesloom.operators.joins import join_summary, left_join_where, bloom_might_contain
from salesloom.plans.dimensions import with_customer, with_order, with_product
from salesloom.sources.star import Star, reusable

_ORDER_COLUMNS = ("order_id", "order_date", "customer_id", "sales_rep_id")
_RETURN_JOIN_KEYS = ["order_id", "product_id"]


def _aggregate_returns(star: Star, *keys: str) -> DataFrame:
    returns = star.view(base_returns).groupBy(*keys)
    return returns.agg(
        count("*").alias("returns"), F.sum("returned_quantity").alias("returned")
    )


def _line_aggregates() -> list[Column]:
    return [
        count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum("net_price").alias("revenue"),
    ]


def _scale_by_return_count(units_column: str) -> Column:
    return col(units_column) * coalesce("returns", lit(1))


@reusable
def order_sales(star: Star) -> DataFrame:
    """Aggregate sales lines into ``line_count``, ``units``, ``revenue`` and ``cost`` per order.

    Callers must still apply ``with_customer``, and do so at the coarsest grain possible.
    """
    agg_exprs = _line_aggregates()
    detail = star.stored.get(base_sales.__name__)
    if detail is not None:
        return detail.groupBy(*_ORDER_COLUMNS).agg(
            *agg_exprs, gross_sum("total_cost").alias("cost")
        )
    lines = with_product(star.lines, star)
    order_totals = lines.groupBy("order_id").agg(
        *agg_exprs, gross_sum(cost_amount()).alias("cost")
    )
    orders = star.orders.join(star.reps, "sales_rep_id", "left_semi")
    return orders.select(*_ORDER_COLUMNS).join(order_totals, "order_id")


@reusable
def returned_sales(star: Star) -> DataFrame:
    """Inner-join sales lines to ``returns`` counts and ``returned`` units on order and product."""
    sales = star.view(base_sales).select(
        *_RETURN_JOIN_KEYS, "category_name", "country", "quantity"
    )
    candidates = sales.filter(
        bloom_might_contain(star.view(base_returns), *_RETURN_JOIN_KEYS)
    )
    return join_summary(
        candidates, _aggregate_returns(star, *_RETURN_JOIN_KEYS), _RETURN_JOIN_KEYS
    )


def _join_orders_with_returns(star: Star) -> DataFrame:
    """Left-join ``order_sales`` to return totals. If both are stored, most orders skip the join."""
    orders = order_sales(star)
    returns = _aggregate_returns(star, "order_id")
    if not {order_sales.__name__, base_returns.__name__} <= star.stored.keys():
        return orders.join(returns, "order_id", "left")
    may_have_returns = bloom_might_contain(star.view(base_returns), "order_id")
    return left_join_where(orders, returns, "order_id", may_have_returns)


@reusable
def customer_totals(star: Star) -> DataFrame:
    """Aggregate sales and returns for each customer with sales, joining returns on order."""
    orders = _join_orders_with_returns(star)
    totals = orders.groupBy("customer_id").agg(
        F.sum("revenue").alias("lifetime_revenue"),
        count("*").alias("total_orders"),
        F.max("order_date").alias("last_order_date"),
        F.sum(_scale_by_return_count("units")).alias("total_units_sold"),
        F.sum(col("returned") * col("line_count")).alias("total_units_returned"),
    )
    return with_customer(totals, star).select(
        *totals.columns,
        "customer_name",
        ratio("lifetime_revenue", "total_orders").alias("avg_order_value"),
        percent("total_units_returned", "total_units_sold").alias("return_rate_pct"),
    )


@reusable
def product_totals(star: Star) -> DataFrame:
    """Aggregate sales and returns for each product sold, joining returns on order and product."""
    totals = (
        _get_partial_product_totals(star)
        .groupBy("product_id")
        .agg(
            F.sum("units").alias("units_sold"),
            F.sum("revenue").alias("revenue"),
            F.sum("paired_sold").alias("total_units_sold"),
            F.sum("paired_returned").alias("total_units_returned"),
        )
    )
    return (
        with_product(totals, star)
        .withColumn(
            "cost", (col("units_sold") * col("unit_cost")).cast(GROSS_TOTAL_TYPE)
        )
        .withColumn("margin_pct", percent(col("revenue") - col("cost"), "revenue"))
    )


def _get_partial_product_totals(star: Star) -> DataFrame:
    """Compute partial totals of each product's sales and its units over all line-return pairs.

    With the detail tier, each line is counted once and ``returned_sales`` adds the adjustment for
    returns. With the star schema, lines are scanned once. There are nearly as many groups as rows,
    so orders are joined without a sort, and no task holds both the partial and final aggregates.
    """
    detail = star.stored.get(base_sales.__name__)
    if detail is not None:
        sales = detail.selectExpr(
            "product_id",
            "quantity as units",
            "net_price as revenue",
            "quantity as paired_sold",
        )
        return_adjustments = returned_sales(star).selectExpr(
            "product_id",
            "quantity * (returns - 1) as paired_sold",
            "returned as paired_returned",
        )
        return sales.unionByName(return_adjustments, allowMissingColumns=True)
    returns_by_line = star.returns.groupBy("line_item_id").agg(
        count("*").alias("returns"), F.sum("quantity").alias("returned")
    )

    def with_returns_and_order(lines: DataFrame) -> DataFrame:
        return with_order(
            lines.join(returns_by_line, "line_item_id", "left"), star, "shuffle_hash"
        )

    # Bitwise NOT of the ID keeps the same groups but forces a shuffle before the final aggregation.
    return (
        star.lines_through(with_returns_and_order)
        .groupBy(bitwise_not("order_id"), "product_id")
        .agg(
            *_line_aggregates(),
            *(F.sum(name).alias(name) for name in ("returns", "returned")),
        )
        .withColumn("paired_sold", _scale_by_return_count("units"))
        .withColumn("paired_returned", col("returned") * col("line_count"))
    )
