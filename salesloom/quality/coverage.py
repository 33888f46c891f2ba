"""Measure the booked sales excluded from the reporting layers, by exclusion reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from salesloom.functions.money import gross_sum
from salesloom.functions.text import first_matching_label
from salesloom.operators.joins import with_match_flag
from salesloom.sources.star import Source, Star, open_star


def dq_unreported_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate all order lines by their reason for exclusion from reported revenue, if any.

    Each line counts under the first matching reason, so the totals reconcile with the order line
    fact table. The net amount of the ``reported`` row equals total revenue in ``summary_sales``.
    """
    star = open_star(spark, source)
    lines = (
        star.lines.join(_find_order_issues(star).hint("merge"), "order_id", "left")
        .join(star.products, "product_id", "left")
        .join(star.categories, "category_id", "left")
    )
    order_issue = when(isnull("order_date"), "unknown_order").otherwise(col("fault"))
    line_issues = {
        "unknown_product": isnull("category_id"),
        "unknown_category": isnull("category_name"),
        "no_discount": isnull("discount"),
    }
    reporting_status = coalesce(
        order_issue, first_matching_label(line_issues), lit("reported")
    )
    return lines.groupBy(reporting_status.alias("verdict")).agg(
        count("*").alias("line_count"),
        gross_sum("total_price").alias("gross_amount"),
        F.sum("net_price").alias("net_amount"),
    )


def _find_order_issues(star: Star) -> DataFrame:
    reps = star.reps.select("sales_rep_id")
    orders = with_match_flag(star.orders, "sales_rep_id", reps, "has_rep")
    issues = {
        "unknown_customer": isnull("region_id"),
        "unknown_region": isnull("region_name"),
        "unknown_rep": ~col("has_rep"),
    }
    return (
        orders.join(star.customers, "customer_id", "left")
        .join(star.regions, "region_id", "left")
        .select("order_id", "order_date", first_matching_label(issues).alias("fault"))
    )
