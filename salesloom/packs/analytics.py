"""Segments, trends, running totals and rankings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    datediff,
    desc,
    lag,
    lit,
    trunc,
    zeroifnull,
)

from salesloom.functions import rfm
from salesloom.functions.dates import date_literal, year_and_quarter
from salesloom.functions.money import Number, decimal_literal
from salesloom.functions.ratios import ratio
from salesloom.operators.joins import join_summary
from salesloom.operators.ordering import Slices, with_running_sum
from salesloom.operators.top import top_per_group
from salesloom.plans.dimensions import with_customer, with_rep_region
from salesloom.plans.rep_ranking import latest_quarter_revenue, rank_by_attainment
from salesloom.plans.revenue import (
    country_month_revenue,
    customer_revenue,
    order_totals,
    orders_with_lines,
    aggregate_orders,
)
from salesloom.sources.star import Source, Star, open_star


def rfm_segmentation(spark: SparkSession, source: Source) -> DataFrame:
    """Assign RFM scores and a segment to every customer, including those without orders.

    Recency is measured from the latest order date in the dataset. Frequency counts order lines,
    and an order without lines counts as one.
    """
    star = open_star(spark, source)
    orders = order_totals(star)
    customer_metrics = orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.sum(coalesce("line_count", lit(1))).alias("frequency"),
        F.sum("net").alias("monetary"),
    )
    return (
        star.customers.select("customer_id", "customer_name")
        .join(customer_metrics, "customer_id", "left")
        .withColumns({col: zeroifnull(col) for col in ("frequency", "monetary")})
        .withColumn(
            "recency", datediff(date_literal(star.latest_order_date), "last_order_date")
        )
        .select(
            "*",
            rfm.recency_score(F.col("recency")).alias("r_score"),
            rfm.frequency_score(F.col("frequency")).alias("f_score"),
            rfm.monetary_score(F.col("monetary")).alias("m_score"),
        )
        .withColumn("segment", rfm.segment(F.col("r_score"), F.col("f_score")))
    )


def _with_previous_month(star: Star, diff_col: str) -> DataFrame:
    """Compare each country's monthly net revenue with its previous month that had sales."""
    country_window = Window.partitionBy("country").orderBy("year", "month")
    return (
        country_month_revenue(star)
        .select("country", "year", "month", F.col("net").alias("revenue"))
        .withColumn("prev_revenue", lag("revenue").over(country_window))
        .withColumn(diff_col, F.col("revenue") - F.col("prev_revenue"))
    )


def mom_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return month-over-month net revenue change per country, with ``pct_change`` as a fraction."""
    monthly_revenue = _with_previous_month(open_star(spark, source), "change")
    return monthly_revenue.withColumn("pct_change", ratio("change", "prev_revenue"))


def monthly_trend_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Return each country's monthly net revenue and month-over-month change, chronologically."""
    monthly_revenue = _with_previous_month(open_star(spark, source), "diff")
    return monthly_revenue.orderBy("country", "year", "month")


def running_total_quarter(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's net revenue and the quarter-to-date running total.

    Totals are partitioned by the rep's region name and ordered by order date, then order id.
    """
    star = open_star(spark, source)
    group_cols = ["region_name", "year", "quarter"]
    orders = (
        orders_with_lines(star)
        .filter(star.calendar.holds("order_date"))
        .transform(with_rep_region, star)
        .select(
            "region_name",
            *year_and_quarter("order_date"),
            "order_date",
            "order_id",
            "net",
        )
    )
    id_buckets = Slices.of(star.orders, "order_id")
    return with_running_sum(
        orders, group_cols, "order_date", id_buckets, "net", "running_total"
    ).select(
        *group_cols, "order_id", F.col("net").alias("order_revenue"), "running_total"
    )


def rank_reps_in_region(
    spark: SparkSession, source: Source, *, as_of: date | None = None
) -> DataFrame:
    """Rank reps within their region by latest-quarter attainment, and include the average.

    The quarter is the one containing the last calendar day before ``as_of``. Revenue is counted
    once for each quota the rep has ever had, and is compared with the highest of those quotas.
    ``rank_reps_corrected`` compares unweighted revenue with that quarter's quota instead.
    """
    star = open_star(spark, source)
    quotas = star.quotas.groupBy("sales_rep_id").agg(
        count("*").alias("quota_count"), F.max("quota_amount").alias("quota")
    )
    reps = latest_quarter_revenue(star, as_of).join(quotas, "sales_rep_id", "left")
    revenue = F.col("net") * coalesce("quota_count", lit(1))
    return rank_by_attainment(star, reps.withColumn("revenue", revenue))


def _top_customers_per_country(star: Star, customers: DataFrame, top: int) -> DataFrame:
    enriched = with_customer(customers.withColumnRenamed("net", "revenue"), star)
    return top_per_group(
        enriched, "country", [desc("revenue"), "customer_id"], top, "rn"
    )


def top_customer_per_country(spark: SparkSession, source: Source) -> DataFrame:
    """Return each country's top customer by net revenue in the year of the latest order."""
    star = open_star(spark, source)
    year_start = trunc(date_literal(star.latest_order_date), "year")
    orders = orders_with_lines(star, F.col("order_date") >= year_start)
    ranked = _top_customers_per_country(
        star, aggregate_orders(orders, "customer_id"), 1
    )
    return ranked.select(
        "customer_id", "customer_name", "country", "tier", "revenue", "rn"
    )


def top_three_customers_per_country(
    spark: SparkSession, source: Source, *, top: int = 3
) -> DataFrame:
    """Return each country's top customers by lifetime net revenue."""
    star = open_star(spark, source)
    ranked = _top_customers_per_country(star, customer_revenue(star), top).orderBy(
        "country", "rn"
    )
    return ranked.select("customer_id", "customer_name", "country", "revenue")


def products_never_in_high_rev_regions(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date | None = None,
    revenue_above: Number = 1_000_000,
) -> DataFrame:
    """Return products never ordered in any region with high net revenue in the last 12 months."""
    star = open_star(spark, source)
    recent_orders = orders_with_lines(
        star, F.col("order_date") >= star.cutoff(as_of, 12)
    )
    region_totals = aggregate_orders(with_customer(recent_orders, star), "region_id")
    high_revenue_regions = region_totals.filter(
        F.col("net") > decimal_literal(revenue_above)
    ).select("region_id")
    customers = join_summary(
        star.customers, high_revenue_regions, "region_id", "left_semi"
    )
    orders = star.orders.join(customers, "customer_id", "left_semi")
    sold_products = (
        star.lines.join(orders, "order_id", "left_semi").select("product_id").distinct()
    )
    return star.products.join(sold_products, "product_id", "left_anti").select(
        "product_id", "product_name"
    )
