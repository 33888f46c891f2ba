"""Year-over-year revenue bridge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, array, col, posexplode, when, zeroifnull

from salesloom.functions.dates import date_literal, quarter_start, year_and_quarter
from salesloom.functions.money import gross_sum, prorate_amount
from salesloom.sources.star import Source, open_star


def revenue_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each category's year-over-year change in quarterly net revenue into three effects.

    For a product sold in both quarters, the volume effect is its change in units at the prior
    realized price, and the price effect is the remainder. The change for any other product is the
    assortment effect. Lines with a null discount have no net revenue, so their units are excluded.
    """
    star = open_star(spark, source)
    sales = (
        star.lines.filter(col("discount").isNotNull())
        .join(star.orders, "order_id")
        .groupBy("product_id", quarter_start("order_date").alias("sold_in"))
        .agg(F.sum("quantity").alias("units"), F.sum("net_price").alias("revenue"))
    )
    # Emit each quarter's sales twice: for that quarter, and as the baseline for one year later.
    comparison_periods = posexplode(array("sold_in", add_months("sold_in", 12)))
    pivot_aggs = (
        zeroifnull(F.sum(when(col("age") == lag, col(metric)))).alias(
            f"{prefix}{metric}"
        )
        for lag, prefix in enumerate(("", "prior_"))
        for metric in ("units", "revenue")
    )
    units = col("units")
    prior_units = col("prior_units")
    prior_revenue = col("prior_revenue")
    sold_in_both = (units > 0) & (prior_units > 0)
    change = col("revenue") - prior_revenue
    volume_effect = when(
        sold_in_both, prorate_amount(prior_revenue, units - prior_units, prior_units)
    )
    return (
        sales.select("*", comparison_periods.alias("age", "period"))
        .filter(col("period") <= date_literal(star.latest_order_date))
        .groupBy("product_id", "period")
        .agg(*pivot_aggs)
        .join(star.products, "product_id")
        .withColumn("volume", volume_effect)
        .groupBy("category_id", *year_and_quarter("period"))
        .agg(
            F.sum(prior_revenue).alias("prior_revenue"),
            zeroifnull(gross_sum("volume")).alias("volume_effect"),
            zeroifnull(F.sum(change - col("volume"))).alias("price_effect"),
            zeroifnull(F.sum(when(~sold_in_both, change))).alias("assortment_effect"),
            F.sum("revenue").alias("revenue"),
        )
    )
