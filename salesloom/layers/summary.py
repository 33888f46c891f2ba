"""Summary tier: sales, return and quota totals by region, category, customer, product and rep."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from salesloom.functions.dates import month_start, year_and_quarter
from salesloom.functions.money import gross_sum
from salesloom.layers.detail import base_returns, base_sales
from salesloom.layers.totals import (
    customer_totals,
    order_sales,
    product_totals,
    returned_sales,
)
from salesloom.plans.dimensions import (
    with_customer,
    with_order,
    with_product,
    with_rep_name,
)
from salesloom.sources.star import Source, Star, open_star


def gross_margin() -> Column:
    """Return ``total_revenue`` minus ``total_cost``."""
    return col("total_revenue") - col("total_cost")


def summary_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate revenue, cost, orders, units and margin by region and month."""
    star = open_star(spark, source)
    return (
        order_sales(star)
        .transform(with_customer, star)
        .groupBy("country", "region_name", month_start("order_date").alias("month"))
        .agg(
            F.sum("revenue").alias("total_revenue"),
            F.sum("cost").alias("total_cost"),
            count("*").alias("order_count"),
            F.sum("units").alias("units_sold"),
        )
        .withColumn("gross_margin", gross_margin())
    )


def summary_sales_category(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate units, revenue, cost and margin by category name, country and month."""
    return (
        open_star(spark, source)
        .view(base_sales)
        .groupBy("category_name", "country", month_start("order_date").alias("month"))
        .agg(
            F.sum("quantity").alias("units_sold"),
            F.sum("net_price").alias("total_revenue"),
            gross_sum("total_cost").alias("total_cost"),
        )
        .withColumn("gross_margin", gross_margin())
    )


def summary_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Compute lifetime revenue, order count, last order date and average order value per buyer."""
    return customer_totals(open_star(spark, source)).select(
        "customer_id",
        "customer_name",
        "lifetime_revenue",
        "total_orders",
        "last_order_date",
        "avg_order_value",
    )


def summary_customer_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Compute units sold, units returned and return rate per customer, joining returns on order.

    Both sums include the fan-out from joining every line of an order to every return of that
    order. Use ``customer_returns_corrected`` to count each line and return once.
    """
    return customer_totals(open_star(spark, source)).select(
        "customer_id", "total_units_sold", "total_units_returned", "return_rate_pct"
    )


def summary_product(spark: SparkSession, source: Source) -> DataFrame:
    """Compute units, revenue, cost and margin percentage for each product sold."""
    return product_totals(open_star(spark, source)).select(
        "product_id",
        "sku",
        "product_name",
        "category_name",
        "units_sold",
        "revenue",
        "cost",
        "margin_pct",
    )


def summary_product_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Compute units sold and returned per product, joining returns on order and product.

    A line is counted once per matching return, and a return once per matching line.
    Use ``product_returns_corrected`` to count each once.
    """
    totals = product_totals(open_star(spark, source))
    return totals.select("product_id", "total_units_sold", "total_units_returned")


def _get_matched_returns(star: Star) -> DataFrame:
    """Enrich returns with category, country and the number of matching sales ``lines``.

    The stored detail tier already has these dimensions. When reading from the star schema, returns
    are pre-aggregated before the joins.
    """
    join_keys = ["order_id", "product_id"]
    line_count = count("*").alias("lines")
    metrics = {
        "returns": lit(1),
        "units": col("returned_quantity"),
        "value": zeroifnull("return_amount"),
    }
    returns = star.view(base_returns).withColumns(
        {"month": month_start("return_date"), **metrics}
    )
    if base_sales.__name__ in star.stored:
        match_counts = (
            returned_sales(star)
            .groupBy(*join_keys, "category_name", "country")
            .agg(line_count)
        )
        return returns.join(match_counts, join_keys)
    return (
        returns.groupBy(*join_keys, "reason", "month")
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .join(star.lines.groupBy(*join_keys).agg(line_count), join_keys)
        .transform(with_order, star)
        .transform(with_product, star)
    )


def summary_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate return count, units and value by category name, country, reason and return month.

    A return is counted once for each sales line with the same order and product.
    """
    return (
        _get_matched_returns(open_star(spark, source))
        .groupBy("category_name", "country", "reason", "month")
        .agg(
            F.sum(col("lines") * col("returns")).alias("return_count"),
            F.sum(col("lines") * col("units")).alias("total_units_returned"),
            gross_sum(col("lines") * col("value")).alias("total_return_value"),
        )
    )


def summary_rep_period(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate revenue and customer count by rep, customer region name and calendar quarter."""
    star = open_star(spark, source)
    rep_customer_revenue = (
        order_sales(star)
        .filter(star.calendar.holds("order_date"))
        .groupBy("sales_rep_id", "customer_id", *year_and_quarter("order_date"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    group_keys = ("region_name", "year", "quarter")
    return (
        with_customer(rep_customer_revenue, star)
        .groupBy("sales_rep_id", *group_keys)
        .agg(F.sum("revenue").alias("revenue"), count("*").alias("customer_count"))
        .transform(with_rep_name, star)
        .select(
            "sales_rep_id", "sales_rep_name", *group_keys, "revenue", "customer_count"
        )
    )


def summary_quota_quarter(spark: SparkSession, source: Source) -> DataFrame:
    """Sum quotas by rep and quarter, attributing each quota in full to its starting quarter."""
    quotas = open_star(spark, source).quotas
    grouped_quotas = quotas.groupBy("sales_rep_id", *year_and_quarter("period_start"))
    return grouped_quotas.agg(gross_sum("quota_amount").alias("quota_amount"))
