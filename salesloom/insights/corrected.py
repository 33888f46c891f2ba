"""Corrected versions of the standard reports that count each line, return and quota once.

By definition, several standard reports count rows multiple times because of join fan-out. These
versions reconcile with the accounting totals.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from salesloom.functions.dates import month_index, month_start, quarter_start
from salesloom.functions.money import gross_sum
from salesloom.functions.ratios import percent, ratio
from salesloom.layers.detail import base_returns
from salesloom.layers.summary import summary_quota_quarter, summary_sales
from salesloom.layers.totals import order_sales
from salesloom.plans.dimensions import (
    with_customer,
    with_order,
    with_product,
    with_rep_region,
)
from salesloom.plans.quotas import quota_totals
from salesloom.plans.rep_ranking import latest_quarter_revenue, rank_by_attainment
from salesloom.sources.star import Source, Star, open_star

MONTHS_PER_QUARTER = 3


def exec_summary_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each region's monthly sales with one third of its reps' total quarterly quota."""
    star = open_star(spark, source)
    quotas = (
        with_rep_region(star.quotas, star)
        .groupBy(
            "country", "region_name", quarter_start("period_start").alias("quarter")
        )
        .agg(gross_sum("quota_amount").alias("quarter_quota"))
    )
    quarterly_run_rate = col("total_revenue") * MONTHS_PER_QUARTER
    return (
        star.view(summary_sales)
        .withColumn("quarter", quarter_start("month"))
        .join(quotas, ["country", "region_name", "quarter"], "left")
        .select(
            "country",
            "region_name",
            "month",
            "total_revenue",
            "gross_margin",
            "order_count",
            ratio("total_revenue", "order_count").alias("avg_order_value"),
            "quarter_quota",
            percent(quarterly_run_rate, "quarter_quota").alias("quota_attainment_pct"),
        )
    )


def customer_returns_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the corrected return rate and revenue after refunds for each customer with sales."""
    star = open_star(spark, source)
    returns = (
        star.view(base_returns)
        .transform(with_product, star)
        .groupBy("order_id")
        .agg(
            F.sum("returned_quantity").alias("returned"),
            F.sum("return_amount").alias("refund"),
        )
    )
    units_sold = F.sum("units")
    units_returned = F.sum(zeroifnull("returned"))
    refunds = gross_sum(zeroifnull("refund"))
    totals = (
        order_sales(star)
        .join(returns, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            units_sold.alias("total_units_sold"),
            units_returned.alias("total_units_returned"),
            percent(units_returned, units_sold).alias("return_rate_pct"),
            refunds.alias("total_return_value"),
            (zeroifnull(F.sum("revenue")) - refunds).alias("revenue_after_returns"),
        )
    )
    return with_customer(totals, star).select(*totals.columns)


def _join_lines_with_returns(star: Star) -> DataFrame:
    returns = star.returns.groupBy("line_item_id").agg(
        F.sum("quantity").alias("returned"), F.sum("return_amount").alias("refund")
    )
    return with_order(star.lines.join(returns, "line_item_id", "left"), star)


def _compute_return_rates(lines: DataFrame, *keys: str) -> DataFrame:
    units_sold = F.sum("quantity")
    units_returned = F.sum(zeroifnull("returned"))
    return lines.groupBy(*keys).agg(
        units_sold.alias("total_units_sold"),
        units_returned.alias("total_units_returned"),
        percent(units_returned, units_sold).alias("return_rate_pct"),
        zeroifnull(gross_sum("refund")).alias("total_return_value"),
    )


def product_returns_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the corrected return rate and total refunds for each product with sales."""
    star = open_star(spark, source)
    rates = _compute_return_rates(_join_lines_with_returns(star), "product_id")
    return with_product(rates, star).select(*rates.columns)


def returns_by_sale_month(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate returns by category name, country and month of sale, regardless of return date."""
    star = open_star(spark, source)
    lines = with_product(_join_lines_with_returns(star), star)
    lines_with_month = lines.withColumn("month", month_start("order_date"))
    return _compute_return_rates(lines_with_month, "category_name", "country", "month")


def quota_attainment_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """Return each quota with its rep's order count, net revenue and attainment for its period."""
    return quota_totals(open_star(spark, source)).select(
        "quota_id",
        "sales_rep_id",
        "period_start",
        "period_end",
        "quota_amount",
        "order_count",
        "revenue",
        percent("revenue", "quota_amount").alias("attainment_pct"),
    )


def rank_reps_corrected(
    spark: SparkSession, source: Source, *, as_of: date | None = None
) -> DataFrame:
    """Rank reps within each region by latest-quarter revenue divided by that quarter's quota."""
    star = open_star(spark, source)
    reps = latest_quarter_revenue(star, as_of).join(
        star.view(summary_quota_quarter), ["sales_rep_id", "year", "quarter"], "left"
    )
    column_renames = {"net": "revenue", "quota_amount": "quota"}
    return rank_by_attainment(star, reps.withColumnsRenamed(column_renames))


def monthly_trend_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each region's month-over-month and year-over-year change in monthly revenue."""
    window = Window.partitionBy("country", "region_name").orderBy(month_index("month"))
    revenue = col("total_revenue")
    prev_month, prev_year = (
        F.max(revenue).over(window.rangeBetween(-n, -n)) for n in (1, 12)
    )
    return (
        open_star(spark, source)
        .view(summary_sales)
        .select(
            "country",
            "region_name",
            "month",
            "total_revenue",
            prev_month.alias("prev_month_revenue"),
            percent(revenue - prev_month, prev_month).alias("mom_change_pct"),
            prev_year.alias("prev_year_revenue"),
            percent(revenue - prev_year, prev_year).alias("yoy_change_pct"),
        )
    )
