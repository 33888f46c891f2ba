"""Customer cohort retention and entity resolution."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collate,
    count,
    explode,
    forall,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    sequence,
    zeroifnull,
)

from salesloom.functions.dates import date_literal, month_index, month_start
from salesloom.functions.ratios import percent, ratio
from salesloom.functions.text import trim_to_null
from salesloom.operators.components import connected_components
from salesloom.operators.joins import join_summary
from salesloom.plans.revenue import order_totals, aggregate_orders
from salesloom.sources.scratch import materialized
from salesloom.sources.star import Source, open_star


def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention by first-order cohort, including months with no orders.

    ``retention_pct`` is the percentage of the cohort that ordered in that month.
    ``value_per_customer`` is the cohort's cumulative net revenue divided by its size.
    """
    star = open_star(spark, source)
    cohort_age = month_index("month") - month_index("cohort_month")
    active_months = materialized(
        aggregate_orders(
            order_totals(star), "customer_id", month_start("order_date").alias("month")
        )
        .join(star.customers, "customer_id", "left_semi")
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", cohort_age.alias("months_since"))
        .agg(count("*").alias("buyers"), F.sum("net").alias("net"))
    )
    max_cohort_age = month_index(date_literal(star.latest_order_date)) - month_index(
        "cohort_month"
    )
    month_spine = active_months.filter("months_since = 0").select(
        "cohort_month",
        explode(sequence(lit(0), max_cohort_age)).alias("months_since"),
        col("buyers").alias("cohort_size"),
    )
    buyers = zeroifnull("buyers")
    revenue = zeroifnull("net")
    window = Window.partitionBy("cohort_month").orderBy("months_since")
    return month_spine.join(
        active_months, ["cohort_month", "months_since"], "left"
    ).select(
        *month_spine.columns,
        buyers.alias("active_customers"),
        percent(buyers, "cohort_size").alias("retention_pct"),
        revenue.alias("revenue"),
        ratio(F.sum(revenue).over(window), "cohort_size").alias("value_per_customer"),
    )


def customer_master_match(spark: SparkSession, source: Source) -> DataFrame:
    """Group likely duplicate customers and assign each group's lowest id as its master id.

    Customers match on code, or on name within a country, after normalizing case and spacing. Groups
    are the connected components of the match graph. Each customer is linked only to the lowest id
    sharing its match key, which avoids a pairwise join on common names.
    """
    star = open_star(spark, source)
    code = _normalize_text("customer_code")
    name = _normalize_text("customer_name")
    country = col("country")
    match_keys = array(array(code), array(name, country))
    customer_keys = (
        star.customers.join(star.regions, "region_id", "left")
        .select("customer_id", explode(match_keys).alias("key"))
        .filter(forall("key", isnotnull))
    )
    min_ids = customer_keys.groupBy("key").agg(F.min("customer_id").alias("first_id"))
    edges = join_summary(customer_keys, min_ids, "key").select(
        "customer_id", "first_id"
    )
    master_ids = connected_components(edges).toDF("customer_id", "master_customer_id")
    matched = star.customers.join(master_ids, "customer_id", "left").withColumn(
        "master_customer_id", coalesce("master_customer_id", "customer_id")
    )
    duplicate_counts = master_ids.groupBy("master_customer_id").count()
    return join_summary(matched, duplicate_counts, "master_customer_id", "left").select(
        "customer_id",
        "master_customer_id",
        (zeroifnull("count") + 1).alias("group_size"),
    )


def _normalize_text(column: str) -> Column:
    """Trim, collapse spaces and apply locale-independent lowercasing. Blank text becomes null."""
    trimmed = trim_to_null(regexp_replace(column, " +", " "))
    return collate(lower(collate(trimmed, "UNICODE")), "UTF8_BINARY")
