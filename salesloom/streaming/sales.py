"""Incrementally update the sales summary by region and month as order lines arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit

from salesloom.functions.dates import month_start
from salesloom.layers.summary import gross_margin
from salesloom.layers.totals import order_sales
from salesloom.operators.joins import with_match_flag, in_key_range
from salesloom.plans.dimensions import with_customer
from salesloom.sources.schema import LINES, ORDERS
from salesloom.sources.scratch import new_scratch_path
from salesloom.sources.star import Source, Star, open_star
from salesloom.streaming.feed import read_source_stream, run_stream
from salesloom.streaming.tables import AppendedTable, MergedTable, ReplacedTable

_GROUP_COLUMNS = ("country", "region_name", "month")
_SUM_COLUMNS = ("total_revenue", "total_cost", "order_count", "units_sold")
_SUMMARY_SCHEMA = """
    country string, region_name string, month date,
    total_revenue decimal(38,4), total_cost decimal(38,2), order_count bigint, units_sold bigint
"""


def sales_postings(spark: SparkSession, target: str) -> AppendedTable:
    """Return the table of sales deltas per batch and order.

    ``order_count`` is 1 only in an order's first posting.
    """
    ddl = f"order_id bigint, {_SUMMARY_SCHEMA}"
    return AppendedTable(spark, f"{target}/sales_postings", ddl, key="order_id")


def early_arriving_lines(spark: SparkSession, target: str) -> MergedTable:
    """Return the table of lines that arrived before their order.

    ``is_waiting`` is true until the order arrives.
    """

    def merge(lines: DataFrame) -> DataFrame:
        return lines.groupBy(*LINES.columns).agg(
            bool_and("is_waiting").alias("is_waiting")
        )

    ddl = f"{LINES.ddl}, is_waiting boolean"
    return MergedTable(spark, f"{target}/early_lines", ddl, key="order_id", merge=merge)


def current_sales_summary(spark: SparkSession, target: str) -> ReplacedTable:
    """Return the table of ``summary_sales`` rows for the lines received so far."""
    ddl = f"{_SUMMARY_SCHEMA}, gross_margin decimal(38,4)"
    return ReplacedTable(spark, f"{target}/current_sales_summary", ddl)


def stream_summary_sales(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally add incoming order lines to the sales summary under ``target``.

    Each order is counted once, even if its lines span multiple batches. Early-arriving lines are
    buffered until their order arrives. Dimension file listings are refreshed for each batch, and
    dimension rows must arrive before the rows that reference them.
    """
    star = open_star(spark, source)
    target = target or new_scratch_path(spark)
    postings = sales_postings(spark, target)
    summary = current_sales_summary(spark, target)
    early_lines = early_arriving_lines(spark, target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        in_range = in_key_range(batch_df, "order_id")
        snapshot = star.relisted()
        orders = snapshot.orders.filter(in_range)
        lines = _resolve_ready_lines(batch_df, orders, early_lines, in_range, batch_id)
        batch_star = snapshot.with_stored({LINES.name: lines, ORDERS.name: orders})
        deltas = postings.write(
            batch_id,
            _build_postings(
                batch_star, postings.read(before=batch_id).filter(in_range)
            ),
        )
        combined = summary.read(before=batch_id).unionByName(
            deltas, allowMissingColumns=True
        )
        totals = combined.groupBy(*_GROUP_COLUMNS).agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
        )
        summary.write(batch_id, totals.withColumn("gross_margin", gross_margin()))

    # New orders appear in the stream as rows with only order_id populated.
    new_orders = read_source_stream(star, ORDERS, files_per_batch).select("order_id")
    stream = read_source_stream(star, LINES, files_per_batch).unionByName(
        new_orders, allowMissingColumns=True
    )
    run_stream(stream, process_batch, postings.checkpoint, every)
    return summary.read()


def _resolve_ready_lines(
    batch_df: DataFrame,
    orders: DataFrame,
    early_lines: MergedTable,
    in_range: Column,
    batch_id: int,
) -> DataFrame:
    """Return new lines with a matching order, plus buffered lines whose order just arrived.

    Changes to ``is_waiting`` are persisted first. A retried batch reuses those changes, even if
    more orders have arrived since.
    """
    lines = batch_df.filter("line_item_id is not null")
    new_orders = batch_df.filter("line_item_id is null")
    buffered = early_lines.read(before=batch_id).filter(in_range & col("is_waiting"))
    unmatched = lines.join(orders, "order_id", "left_anti").withColumn(
        "is_waiting", lit(True)
    )
    resolved = buffered.join(new_orders, "order_id", "left_semi").withColumn(
        "is_waiting", lit(False)
    )
    changes = early_lines.write(batch_id, unmatched.unionByName(resolved))
    matched = lines.join(changes.filter("is_waiting"), "line_item_id", "left_anti")
    return matched.unionByName(changes.filter("not is_waiting").drop("is_waiting"))


def _build_postings(star: Star, previous_postings: DataFrame) -> DataFrame:
    counted_orders = previous_postings.filter("order_count = 1").select("order_id")
    orders = with_match_flag(
        order_sales(star), "order_id", counted_orders, "was_counted"
    )
    return with_customer(orders, star).select(
        "order_id",
        "country",
        "region_name",
        month_start("order_date").alias("month"),
        col("revenue").alias("total_revenue"),
        col("cost").alias("total_cost"),
        (~col("was_counted")).cast("bigint").alias("order_count"),
        col("units").alias("units_sold"),
    )
