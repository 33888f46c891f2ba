"""Build effective-dated history tables for order versions and account ownership."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct

from salesloom.operators.periods import sum_over_periods, build_timeline
from salesloom.operators.versions import build_version_history
from salesloom.plans.revenue import order_totals
from salesloom.sources.scratch import materialized
from salesloom.sources.star import Source, open_star
from salesloom.sources.store import TableStore
from salesloom.warehouse.staging import accepted_entries, checked_entries

ORDER_HISTORY_TABLE = "order_history"
TIMELINE_TABLE = "assignment_timeline"

_ORDER_STATE_COLUMNS = (
    "customer_id",
    "sales_rep_id",
    "order_date",
    "shipping_date",
    "status",
)


def order_history_build(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Build and publish the SCD Type 2 history of order headers.

    The stored order is the first version. Each accepted feed update that changes the header creates
    a new version. ``valid_to`` is exclusive, and null for the current version.
    """
    star = open_star(spark, source)
    state = struct(*_ORDER_STATE_COLUMNS)
    updates = materialized(
        accepted_entries(checked_entries(star))
        .groupBy("order_id", col("entered_at").alias("valid_from"))
        .agg(max_by(state, "entry_id").alias("state"))
    )
    stored = star.orders.select("order_id", state.alias("state"))
    updated_ids = updates.select("order_id").distinct()
    states = updates.unionByName(
        stored.join(updated_ids, "order_id"), allowMissingColumns=True
    )
    unchanged = stored.join(updated_ids, "order_id", "left_anti").withColumn(
        "version", lit(1)
    )
    history = (
        build_version_history(states, "order_id")
        .unionByName(unchanged, allowMissingColumns=True)
        .select("order_id", "version", "state.*", "valid_from", "valid_to")
        .withColumn("is_current", col("valid_to").isNull())
        .orderBy("order_id", "version")
    )
    return TableStore(spark, target).publish(ORDER_HISTORY_TABLE, history)


def assignment_timeline_build(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Build and publish account ownership periods with their order counts and revenue.

    Overlapping assignments are resolved by latest start date, then highest ID. An older assignment
    resumes when the overriding one ends. ``valid_to`` is inclusive, and null for open periods.
    """
    star = open_star(spark, source)
    assignments = star.assignments.withColumnsRenamed(
        {"start_date": "first_day", "end_date": "last_day"}
    )
    periods = build_timeline(
        assignments, "customer_id", "sales_rep_id", ["first_day", "assignment_id"]
    )
    bounded_periods = materialized(periods).withColumns(
        {"valid_to": col("last_day"), "last_day": coalesce("last_day", lit(date.max))}
    )
    orders = order_totals(star).withColumns(
        {"day": col("order_date"), "order_count": lit(1), "revenue": col("net")}
    )
    totals = sum_over_periods(
        bounded_periods, orders, "customer_id", ["order_count", "revenue"]
    )
    timeline = totals.drop("last_day").withColumnRenamed("first_day", "valid_from")
    return TableStore(spark, target).publish(TIMELINE_TABLE, timeline)
