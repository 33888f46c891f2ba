"""Compare revenue with the quotas in effect on the order date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from salesloom.functions.money import gross_sum
from salesloom.operators.periods import sum_over_periods
from salesloom.plans.revenue import order_totals
from salesloom.sources.star import Star, reusable


def quota_totals(star: Star) -> DataFrame:
    """Return each quota with its rep's order totals for the period, or 0 if there are no orders.

    The totals are ``order_count``, ``line_count``, ``revenue`` and ``orders_with_revenue``.
    """
    measures = {
        "order_count": lit(1),
        "line_count": col("line_count"),
        "revenue": col("net"),
        "orders_with_revenue": col("net").isNotNull().cast("int"),
    }
    orders = (
        order_totals(star).withColumnRenamed("order_date", "day").withColumns(measures)
    )
    quotas = star.quotas.select(
        "quota_id",
        "sales_rep_id",
        "quota_amount",
        col("period_start").alias("first_day"),
        col("period_end").alias("last_day"),
    )
    totals = sum_over_periods(quotas, orders, "sales_rep_id", list(measures))
    return totals.withColumnsRenamed(
        {"first_day": "period_start", "last_day": "period_end"}
    )


@reusable
def line_weighted_quotas(star: Star) -> DataFrame:
    """Sum ``revenue`` and ``quota`` per known rep over all (order line, active quota) pairs.

    A quota counts once per line in its period, and a line once per quota covering its order date.
    Each quota is multiplied by its line count to avoid the fan-out of joining the pairs.
    """
    totals = (
        quota_totals(star)
        .filter(col("line_count") > 0)
        .groupBy("sales_rep_id")
        .agg(
            F.sum(when(col("orders_with_revenue") > 0, col("revenue"))).alias(
                "revenue"
            ),
            gross_sum(col("quota_amount") * col("line_count")).alias("quota"),
        )
    )
    return totals.join(star.reps.select("sales_rep_id"), "sales_rep_id")
