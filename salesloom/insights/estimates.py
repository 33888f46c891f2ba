"""Approximate distinct counts and percentiles using bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    year,
)

from salesloom.functions.dates import month_index, month_start
from salesloom.plans.dimensions import with_customer
from salesloom.plans.revenue import order_totals
from salesloom.sources.star import Source, open_star

# 2**14 registers give a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
PERCENTILES = (50, 90, 99)


def approx_active_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct ordering customers per country, monthly and over the trailing 12 months.

    Orders are scanned once. The 12-month estimate merges the monthly HyperLogLog sketches,
    including the current month's.
    """
    star = open_star(spark, source)
    window_12m = (
        Window.partitionBy("country").orderBy(month_index("month")).rangeBetween(-11, 0)
    )
    return (
        with_customer(star.orders, star)
        .groupBy("country", month_start("order_date").alias("month"))
        .agg(
            count("*").alias("order_count"),
            hll_sketch_agg("customer_id", SKETCH_BITS).alias("in_month"),
        )
        .withColumn("in_year", hll_union_agg("in_month").over(window_12m))
        .select(
            "country",
            "month",
            "order_count",
            hll_sketch_estimate("in_month").alias("active_customers"),
            hll_sketch_estimate("in_year").alias("active_customers_12m"),
        )
    )


def approx_order_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of net order value per country and year."""
    star = open_star(spark, source)
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    quantiles = percentile_approx(
        col("net").cast("double"), probabilities, PERCENTILE_ACCURACY
    )
    return (
        order_totals(star)
        .filter(col("net").isNotNull())
        .transform(with_customer, star)
        .groupBy("country", year("order_date").alias("year"))
        .agg(
            count("*").alias("order_count"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(PERCENTILES)
            ),
        )
    )
