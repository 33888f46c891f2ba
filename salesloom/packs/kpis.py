"""The eight key performance indicators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count, desc, expr

from salesloom.functions.dates import year_and_quarter
from salesloom.functions.money import with_line_amounts
from salesloom.functions.ratios import percent, ratio
from salesloom.plans.dimensions import product_lines
from salesloom.plans.quotas import line_weighted_quotas
from salesloom.plans.returns import return_weighted_units
from salesloom.plans.revenue import (
    country_month_revenue,
    product_revenue,
    region_month_revenue,
    roll_up,
)
from salesloom.sources.star import Source, open_star


def kpi_gross_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue before discounts by calendar month and customer country."""
    return (
        country_month_revenue(open_star(spark, source))
        .select("year", "month", "country", col("gross").alias("gross_revenue"))
        .orderBy("year", "month", "country")
    )


def kpi_net_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue after discounts by calendar quarter and the product's direct category."""
    star = open_star(spark, source)
    orders = star.orders.filter(star.calendar.holds("order_date"))
    order_quarters = orders.select("order_id", *year_and_quarter("order_date"))
    if product_lines.__name__ in star.stored:
        sales = with_line_amounts(product_lines(star)).join(order_quarters, "order_id")
    else:
        sales = (
            star.lines.join(order_quarters, "order_id")
            .groupBy("year", "quarter", "product_id")
            .agg(F.sum("net_price").alias("net_price"))
            .join(star.products, "product_id")
        )
    grouped_sales = sales.groupBy("year", "quarter", "category_id")
    return grouped_sales.agg(F.sum("net_price").alias("net_revenue"))


def kpi_gross_margin_pct(spark: SparkSession, source: Source) -> DataFrame:
    """Return realized margin as a percentage of net revenue per category.

    Lines with a null discount have no net revenue, so their cost is excluded as well.
    """
    star = open_star(spark, source)
    margin = col("net") - col("net_units") * col("unit_cost")
    return (
        product_revenue(star)
        .join(star.products, "product_id")
        .groupBy("category_id")
        .agg(percent(F.sum(margin), F.sum("net")).alias("gross_margin_percent"))
    )


def kpi_avg_order_value(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average net value of orders with lines by region and month, across all years."""
    return roll_up(
        region_month_revenue(open_star(spark, source)), "region_id", "month"
    ).select("region_id", "month", ratio("net", "order_count").alias("avg_order_value"))


def kpi_return_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute units returned as a percentage of units sold per product name.

    A line with multiple returns is counted as sold once per return.
    """
    star = open_star(spark, source)
    return (
        return_weighted_units(star, "product_id")
        .join(star.products, "product_id")
        .groupBy("product_name")
        .agg(percent(F.sum("units_returned"), F.sum("units_sold")).alias("return_rate"))
    )


def kpi_quota_attainment(spark: SparkSession, source: Source) -> DataFrame:
    """Return each rep's net revenue as a percentage of the quotas in effect.

    Quotas are counted once per order line. ``quota_attainment_corrected`` counts each quota once.
    """
    totals = line_weighted_quotas(open_star(spark, source))
    return totals.select(
        "sales_rep_id", percent("revenue", "quota").alias("quota_attainment")
    )


def kpi_order_frequency(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's average orders per active quarter (Q1-Q4), with all years combined."""
    star = open_star(spark, source)
    # A bitmask with one bit per quarter counts distinct quarters without a second shuffle.
    quarter_count = bit_count(bit_or(expr("shiftleft(1, quarter(order_date))")))
    return (
        star.orders.filter(star.calendar.holds("order_date"))
        .groupBy("customer_id")
        .agg(ratio(count("*"), quarter_count).alias("order_frequency"))
        .join(star.customers, "customer_id")
        .select("customer_id", "tier", "order_frequency")
    )


def kpi_top_products(
    spark: SparkSession, source: Source, *, top: int = 10
) -> DataFrame:
    """Return the top product names by net revenue. Products with the same name are combined."""
    star = open_star(spark, source)
    return (
        product_revenue(star)
        .join(star.products, "product_id")
        .groupBy("product_name")
        .agg(F.sum("net").alias("total_revenue"))
        .orderBy(desc("total_revenue"), "product_name")
        .limit(top)
    )
