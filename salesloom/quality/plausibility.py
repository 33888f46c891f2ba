"""Data quality checks for rows that satisfy the schema but violate business rules."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when

from salesloom.operators.copies import find_duplicates
from salesloom.operators.joins import join_summary, with_match_flag
from salesloom.operators.periods import find_overlapping_periods
from salesloom.operators.stack import stack
from salesloom.sources.schema import (
    ASSIGNMENTS,
    LINES,
    ORDERS,
    PROMOTIONS,
    QUOTAS,
    RETURNS,
    Table,
)
from salesloom.sources.scratch import materialized
from salesloom.sources.star import Source, Star, open_star


def dq_business_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Report rows with inconsistent dates or quantities, once per violated rule."""
    star = open_star(spark, source)
    return stack([_check_orders(star), *_check_returns(star), *_check_periods(star)])


def dq_duplicate_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate orders: different IDs with the same customer, order date and lines.

    Each duplicate includes the ID of the original order and the group size, original included.
    """
    star = open_star(spark, source)
    headers = star.orders.select("order_id", "customer_id", "order_date")
    duplicates = find_duplicates(
        headers, star.table(LINES).drop("line_item_id"), "order_id"
    )
    group_sizes = duplicates.groupBy("original").agg(
        (count("*") + 1).alias("group_size")
    )
    return join_summary(duplicates, group_sizes, "original").select(
        *headers.columns, col("original").alias("first_order_id"), "group_size"
    )


def _evaluate_rules(
    table: Table, df: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    violations = array(
        *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return df.select(
        lit(table.name).alias("table_name"),
        explode(violations).alias("rule_name"),
        col(table.key).alias("row_id"),
    ).filter(col("rule_name").isNotNull())


def _check_orders(star: Star) -> DataFrame:
    line_order_ids = star.lines.select("order_id").distinct()
    rules = {
        "shipped_before_ordered": col("shipping_date") < col("order_date"),
        "date_key_differs": col("order_date_id") != col("order_date"),
        "no_lines": ~col("has_lines"),
    }
    return _evaluate_rules(
        ORDERS,
        with_match_flag(star.orders, "order_id", line_order_ids, "has_lines"),
        rules,
    )


def _check_returns(star: Star) -> list[DataFrame]:
    """Check return quantities and dates.

    A single join to order lines finds the few suspect lines, so only their returns need to be
    compared with the order date.
    """
    returns_per_line = star.returns.groupBy("line_item_id").agg(
        F.sum("quantity").alias("returned"), F.min("return_date").alias("first_return")
    )
    suspect_lines = materialized(
        star.lines.join(returns_per_line, "line_item_id")
        .join(star.orders, "order_id", "left")
        .withColumn("is_over_returned", col("returned") > col("quantity"))
        .filter(col("is_over_returned") | (col("first_return") < col("order_date")))
        .select("line_item_id", "order_date", "is_over_returned")
    )
    suspect_returns = star.returns.join(suspect_lines, "line_item_id")
    return_date = col("return_date")
    return [
        _evaluate_rules(
            LINES, suspect_lines, {"over_returned": col("is_over_returned")}
        ),
        _evaluate_rules(
            RETURNS,
            suspect_returns,
            {"returned_before_ordered": return_date < col("order_date")},
        ),
        _evaluate_rules(
            RETURNS,
            star.returns,
            {"date_key_differs": return_date != col("return_date_id")},
        ),
    ]


def _check_periods(star: Star) -> list[DataFrame]:
    date_renames = {"start_date": "first_day", "end_date": "last_day"}
    quota_renames = {"period_start": "first_day", "period_end": "last_day"}
    assignments = star.assignments.withColumnsRenamed(date_renames)
    period_rules = {"reversed_period": col("last_day") < col("first_day")}
    return [
        _evaluate_rules(
            QUOTAS, star.quotas.withColumnsRenamed(quota_renames), period_rules
        ),
        _evaluate_rules(
            PROMOTIONS, star.promotions.withColumnsRenamed(date_renames), period_rules
        ),
        _evaluate_rules(ASSIGNMENTS, assignments, period_rules),
        _evaluate_rules(
            ASSIGNMENTS,
            find_overlapping_periods(assignments, "customer_id"),
            {"overlap": lit(True)},
        ),
    ]
