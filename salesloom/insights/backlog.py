"""Order status summary and daily backlog snapshots."""

from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    translate,
    when,
    zeroifnull,
)

from salesloom.functions.dates import date_literal, month_start
from salesloom.functions.money import gross_sum
from salesloom.functions.status import STATUSES, is_open, status_or_default
from salesloom.plans.dimensions import with_customer
from salesloom.plans.revenue import order_totals
from salesloom.sources.scratch import materialized
from salesloom.sources.star import Source, open_star


def order_status_pivot(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders per country and month, with one column per status.

    Matching ignores padding and ASCII case, and a blank status maps to the default. Orders are
    pre-aggregated by raw status, so normalization runs once per group rather than once per order.
    """
    star = open_star(spark, source)
    raw_status_counts = (
        with_customer(star.orders, star)
        .groupBy("country", month_start("order_date").alias("month"), "status")
        .count()
    )
    normalized_status = translate(
        status_or_default("status"), ascii_uppercase, ascii_lowercase
    )
    status = col("status")
    known_statuses = [name.lower() for name in STATUSES]
    return (
        raw_status_counts.withColumn("status", normalized_status)
        .groupBy("country", "month")
        .agg(
            *(
                _count_orders_where(status == name).alias(name.replace(" ", "_"))
                for name in known_statuses
            ),
            _count_orders_where(~status.isin(known_statuses)).alias("other_status"),
            F.sum("count").alias("order_count"),
        )
    )


def _count_orders_where(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0))


def order_backlog_daily(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date | None = None,
    overdue_days: int = 14
) -> DataFrame:
    """Compute the backlog's order count, gross value and overdue count per country and day.

    An order is in the backlog from its order date through the day before it ships. Without a
    shipping date, it stays in the backlog while its status is open. Each order emits only entry and
    exit deltas, and the daily snapshots are a running sum of those deltas.
    """
    star = open_star(spark, source)
    order_date = col("order_date")
    shipping_date = col("shipping_date")
    first_day = star.calendar.first_day
    last_day = date_literal(star.calendar.latest_up_to(star.last_reported_day(as_of)))
    overdue_from = date_add(order_date, max(overdue_days + 1, 0))

    def build_delta(
        day: Column, start_date: Column, waiting: int, overdue: int
    ) -> Column:
        in_backlog = coalesce(shipping_date > start_date, is_open(col("status")))
        counts = lit(waiting).alias("waiting"), lit(overdue).alias("overdue")
        delta = struct(greatest(day, lit(first_day)).alias("day"), *counts)
        return when(in_backlog & day.isNotNull(), delta)

    deltas = array(
        build_delta(order_date, order_date, 1, 0),
        build_delta(shipping_date, order_date, -1, 0),
        build_delta(overdue_from, overdue_from, 0, 1),
        build_delta(shipping_date, overdue_from, 0, -1),
    )
    # Deltas that do not apply have a null day. They are retained so their country still appears.
    changes = materialized(
        with_customer(order_totals(star), star)
        .select("country", "gross", inline(deltas))
        .groupBy("country", col("day").alias("snapshot_date"))
        .agg(
            F.sum("waiting").alias("waiting_orders"),
            gross_sum(col("waiting") * col("gross")).alias("waiting_value"),
            F.sum("overdue").alias("overdue_orders"),
        )
    )
    day_offsets = explode(
        sequence(lit(0), lit((star.calendar.last_day - first_day).days))
    )
    date_spine = (
        changes.select("country").distinct().withColumn("snapshot_date", day_offsets)
    )
    window = Window.partitionBy("country").orderBy("snapshot_date")
    return (
        date_spine.withColumn(
            "snapshot_date", date_add(lit(first_day), "snapshot_date")
        )
        .filter(col("snapshot_date") <= last_day)
        .join(changes, date_spine.columns, "left")
        .withColumns(
            {name: zeroifnull(F.sum(name).over(window)) for name in changes.columns[2:]}
        )
    )
