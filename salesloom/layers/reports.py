"""Report tier: summaries joined, scored and ranked for presentation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    greatest,
    lag,
    lit,
    quarter,
    when,
    year,
)

from salesloom.functions import rfm
from salesloom.functions.dates import date_literal, year_and_quarter
from salesloom.functions.ratios import percent, ratio
from salesloom.layers import summary
from salesloom.layers.totals import customer_totals, product_totals
from salesloom.operators.ordering import with_rank
from salesloom.operators.top import latest_per_key
from salesloom.sources.scratch import materialized
from salesloom.sources.star import Source, Star, open_star

MIN_BUYER_SCORE = 2


def exec_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Report revenue, margin, orders and company-wide quota attainment per region and month.

    Revenue, margin and orders are counted once for every rep with a quota in the month's quarter.
    Use ``exec_summary_corrected`` for totals that reconcile with sales.
    """
    star = open_star(spark, source)
    quotas = (
        star.view(summary.summary_quota_quarter)
        .groupBy("year", "quarter")
        .agg(count("*").alias("reps"), F.sum("quota_amount").alias("total_quota"))
    )
    metrics = ("total_revenue", "gross_margin", "order_count")
    return (
        star.view(summary.summary_sales)
        .select("*", *year_and_quarter("month"))
        .join(quotas, ["year", "quarter"], "left")
        .withColumns(
            {metric: col(metric) * coalesce("reps", lit(1)) for metric in metrics}
        )
        .select(
            "country",
            "region_name",
            "month",
            *metrics,
            ratio("total_revenue", "order_count").alias("avg_order_value"),
            "total_quota",
            percent("total_revenue", "total_quota").alias("quota_attainment_pct"),
        )
    )


def _get_latest_assigned_reps(star: Star) -> DataFrame:
    """Return the rep name from each customer's latest assignment by start date."""
    latest_assignments = latest_per_key(
        star.assignments, "customer_id", "start_date", "assignment_id"
    )
    assigned_reps = latest_assignments.join(star.reps, "sales_rep_id")
    return assigned_reps.select("customer_id", col("full_name").alias("assigned_rep"))


def customer_360(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each customer with sales: lifetime value, return rate, assigned rep and RFM segment.

    Recency is measured from the latest sale across all customers. Frequency is the order count.
    """
    star = open_star(spark, source).with_materialized(customer_totals)
    customers = customer_totals(star)
    latest_sale_date = customers.select(F.max("last_order_date")).scalar()
    monetary_score = rfm.monetary_score(col("lifetime_revenue"))
    return (
        customers.join(_get_latest_assigned_reps(star), "customer_id", "left")
        .select(
            "customer_id",
            "customer_name",
            "lifetime_revenue",
            col("total_orders").alias("order_frequency"),
            "last_order_date",
            "avg_order_value",
            "return_rate_pct",
            "assigned_rep",
            rfm.recency_score(datediff(latest_sale_date, "last_order_date")).alias(
                "r_score"
            ),
            rfm.frequency_score(col("total_orders")).alias("f_score"),
            greatest(monetary_score, lit(MIN_BUYER_SCORE)).alias("m_score"),
        )
        .withColumn("rfm_segment", rfm.segment(col("r_score"), col("f_score")))
    )


def product_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Report sales, margin, return rate and revenue rank within category for each product sold."""
    products = product_totals(
        open_star(spark, source).with_materialized(product_totals)
    ).select(
        "product_id",
        "sku",
        "product_name",
        "category_name",
        "units_sold",
        col("revenue").alias("net_revenue"),
        col("margin_pct").alias("gross_margin_pct"),
        percent("total_units_returned", "total_units_sold").alias("return_rate_pct"),
    )
    return with_rank(products, ["category_name"], "net_revenue", "category_rank")


def rep_scorecard(
    spark: SparkSession, source: Source, *, as_of: date | None = None
) -> DataFrame:
    """Report quarterly revenue per rep and region, with YTD/QTD totals, quota attainment and rank.

    YTD and QTD totals use the year and quarter of the day before ``as_of`` and span all of the
    rep's regions. Attainment compares each region's revenue with the rep's full quota.
    """
    star = open_star(spark, source)
    rep_periods = star.stored.get(summary.summary_rep_period.__name__)
    if rep_periods is None:
        rep_periods = materialized(summary.summary_rep_period(spark, star))
    report_date = date_literal(star.last_reported_day(as_of))
    current_year_revenue = when(col("year") == year(report_date), col("revenue"))
    current_quarter_revenue = when(
        col("quarter") == quarter(report_date), current_year_revenue
    )
    # A rep has at most one row per region and quarter, so window partitions stay small.
    rep_window = Window.partitionBy("sales_rep_id")
    return (
        with_rank(
            rep_periods, ["region_name", "year", "quarter"], "revenue", "rank_in_region"
        )
        .join(
            star.view(summary.summary_quota_quarter),
            ["sales_rep_id", "year", "quarter"],
            "left",
        )
        .select(
            *rep_periods.columns,
            F.sum(current_year_revenue).over(rep_window).alias("revenue_ytd"),
            F.sum(current_quarter_revenue).over(rep_window).alias("revenue_qtd"),
            "quota_amount",
            percent("revenue", "quota_amount").alias("attainment_pct"),
            "rank_in_region",
        )
    )


def monthly_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Report monthly revenue and order value per region, with revenue change from the prior row.

    The window is partitioned by country and ordered by month and region name, so the prior row is
    usually another region in the same month. Use ``monthly_trend_corrected`` to compare a region
    with its own previous month.
    """
    country_window = Window.partitionBy("country").orderBy("month", "region_name")
    prev_revenue = col("prev_month_revenue")
    return (
        open_star(spark, source)
        .view(summary.summary_sales)
        .select(
            "country",
            "region_name",
            "month",
            "total_revenue",
            "order_count",
            ratio("total_revenue", "order_count").alias("avg_order_value"),
            lag("total_revenue").over(country_window).alias("prev_month_revenue"),
        )
        .withColumn(
            "mom_change_pct", percent(col("total_revenue") - prev_revenue, prev_revenue)
        )
    )


def returns_analysis(spark: SparkSession, source: Source) -> DataFrame:
    """Report returns per category, country, reason and month, relative to that month's units sold.

    Returned items may have been sold in an earlier month, so the rate can exceed 100%. Use
    ``returns_by_sale_month`` to compare returns with their original sales.
    """
    star = open_star(spark, source)
    sales = star.view(summary.summary_sales_category)
    return (
        star.view(summary.summary_returns)
        .join(sales, ["category_name", "country", "month"], "left")
        .select(
            "category_name",
            "country",
            "reason",
            "month",
            "return_count",
            "total_units_returned",
            "units_sold",
            percent("total_units_returned", "units_sold").alias("return_rate_pct"),
            "total_return_value",
        )
    )
