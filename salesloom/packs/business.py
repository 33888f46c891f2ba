"""Standard business reports on customers, orders, products and reps."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, quarter, signum, try_divide

from salesloom.functions.dates import date_literal, in_quarter_of
from salesloom.functions.money import Number, decimal_literal
from salesloom.functions.status import is_open
from salesloom.functions.text import contains_any
from salesloom.plans.revenue import (
    customer_revenue,
    orders_with_lines,
    product_revenue,
    aggregate_orders,
)
from salesloom.sources.star import Source, open_star


def gold_high_credit_customers(
    spark: SparkSession,
    source: Source,
    *,
    country: str = "Germany",
    tier: str = "Gold",
    credit_above: Number = 50_000,
) -> DataFrame:
    """Return customers in the given country and tier with a high credit limit, highest first."""
    star = open_star(spark, source)
    in_country_and_tier = (col("country") == country) & (col("tier") == tier)
    return (
        star.customers.join(star.regions, "region_id")
        .filter(
            in_country_and_tier & (col("credit_limit") > decimal_literal(credit_above))
        )
        .orderBy(desc("credit_limit"), "customer_id")
        .select(
            "customer_code",
            "customer_name",
            "tier",
            "credit_limit",
            "country",
            "region_name",
        )
    )


def open_orders_latest_q3(spark: SparkSession, source: Source) -> DataFrame:
    """Return the gross value of each open order in the latest Q3 that has open orders."""
    star = open_star(spark, source)
    is_open_order = is_open(col("status"))
    open_q3_orders = star.orders.filter(is_open_order & (quarter("order_date") == 3))
    latest_date = date_literal(open_q3_orders.agg(F.max("order_date")).first()[0])
    return (
        orders_with_lines(
            star, is_open_order & in_quarter_of(latest_date, "order_date")
        )
        .join(star.customers, "customer_id")
        .select("order_id", "customer_name", "order_date", "status", "gross")
        .withColumnRenamed("gross", "total_order_value")
    )


def high_margin_products(
    spark: SparkSession, source: Source, *, margin_above: Number = 0.3
) -> DataFrame:
    """Return products whose margin on list price exceeds ``margin_above``, highest first."""
    price = col("list_price")
    profit = price - col("unit_cost")
    # Equivalent to profit / price > margin_above, but avoids rounding from the division.
    is_high_margin = (profit - decimal_literal(margin_above) * price) * signum(
        price
    ) > 0
    margin = F.round(try_divide(profit * 100, price), 1).cast("decimal(18,1)")
    return (
        open_star(spark, source)
        .products.filter(is_high_margin)
        .select("product_id", "product_name", "unit_cost", "list_price")
        .withColumn("margin_percent", margin)
        .orderBy(desc("margin_percent"), "product_id")
    )


def reps_without_assignment(
    spark: SparkSession, source: Source, *, as_of: date | None = None, months: int = 6
) -> DataFrame:
    """Return reps with no customer assignment still open or ended in the last ``months`` months."""
    star = open_star(spark, source)
    is_recent = col("end_date").isNull() | (
        col("end_date") >= star.cutoff(as_of, months)
    )
    assigned = star.assignments.filter(is_recent).select("sales_rep_id").distinct()
    return star.reps.join(assigned, "sales_rep_id", "left_anti").select(
        "sales_rep_id", "full_name"
    )


def product_name_keywords(
    spark: SparkSession,
    source: Source,
    *,
    keywords: Sequence[str] = ("Pro", "Plus", "Max"),
) -> DataFrame:
    """Return products whose name contains any of ``keywords`` as a case-sensitive substring."""
    products = open_star(spark, source).products.select("product_id", "product_name")
    return products.filter(contains_any(col("product_name"), keywords))


def delayed_orders(
    spark: SparkSession,
    source: Source,
    *,
    country: str = "Germany",
    days_above: int = 14,
) -> DataFrame:
    """Return orders in the given country that shipped late. Unshipped orders are excluded."""
    star = open_star(spark, source)
    regions = star.regions.filter(col("country") == country)
    customers = star.customers.join(regions, "region_id", "left_semi")
    return (
        star.orders.filter(datediff("shipping_date", "order_date") > days_above)
        .join(customers, "customer_id", "left_semi")
        .select("order_id", "order_date", "shipping_date")
    )


def top_customers_lifetime(
    spark: SparkSession, source: Source, *, top: int = 5
) -> DataFrame:
    """Return the top customers by lifetime net revenue."""
    star = open_star(spark, source)
    return (
        customer_revenue(star)
        .join(star.customers, "customer_id")
        .select("customer_id", "customer_name", col("net").alias("lifetime_value"))
        .orderBy(desc("lifetime_value"), "customer_id")
        .limit(top)
    )


def inactive_customers(
    spark: SparkSession, source: Source, *, as_of: date | None = None, months: int = 6
) -> DataFrame:
    """Return customers who have not ordered in the last ``months`` months or have never ordered."""
    star = open_star(spark, source)
    last_orders = star.orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date")
    )
    last_order_date = col("last_order_date")
    return (
        star.customers.select("customer_id", "customer_name")
        .join(last_orders, "customer_id", "left")
        .filter(
            last_order_date.isNull() | (last_order_date < star.cutoff(as_of, months))
        )
    )


def products_no_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return products that appear on no order line, including inactive products."""
    star = open_star(spark, source)
    unsold = star.products.join(product_revenue(star), "product_id", "left_anti")
    return unsold.select("product_id", "product_name")


def top_reps_lifetime(
    spark: SparkSession, source: Source, *, top: int = 5
) -> DataFrame:
    """Return the top reps by lifetime net revenue from their own orders."""
    star = open_star(spark, source)
    return (
        aggregate_orders(orders_with_lines(star), "sales_rep_id")
        .join(star.reps, "sales_rep_id")
        .select("sales_rep_id", "full_name", col("net").alias("total_revenue"))
        .orderBy(desc("total_revenue"), "sales_rep_id")
        .limit(top)
    )
