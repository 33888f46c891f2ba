"""Impact of each promotion on its product's sales."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_sub,
    datediff,
    inline,
    lit,
    struct,
    when,
)

from salesloom.functions.ratios import percent
from salesloom.operators.periods import sum_over_periods
from salesloom.sources.star import Source, open_star


def promotion_uplift(spark: SparkSession, source: Source) -> DataFrame:
    """Compare product sales during each promotion with the preceding period of equal length.

    Promotions are evaluated independently, so an order line may count toward several.
    """
    star = open_star(spark, source)
    sales = star.lines.join(star.orders, "order_id").select(
        "product_id",
        col("order_date").alias("day"),
        col("quantity").alias("units"),
        col("net_price").alias("revenue"),
    )
    start = col("start_date")
    end = col("end_date")
    baseline_end = date_sub(start, 1)
    baseline_start = date_sub(baseline_end, datediff(end, start))
    phase_structs = array(
        _phase_struct("promo", start, end),
        _phase_struct("baseline", baseline_start, baseline_end),
    )
    phases = star.promotions.select("promotion_id", "product_id", inline(phase_structs))
    pivot_exprs = (
        F.max(when(col("phase") == phase, col(metric))).alias(f"{phase}_{metric}")
        for metric in ("units", "revenue")
        for phase in ("promo", "baseline")
    )
    incremental_units = col("promo_units") - col("baseline_units")
    return (
        sum_over_periods(phases, sales, "product_id", ["units", "revenue"])
        .groupBy("promotion_id", "product_id")
        .agg(*pivot_exprs)
        .withColumn("uplift_pct", percent(incremental_units, "baseline_units"))
    )


def _phase_struct(name: str, first_day: Column, last_day: Column) -> Column:
    return struct(
        lit(name).alias("phase"),
        first_day.alias("first_day"),
        last_day.alias("last_day"),
    )
