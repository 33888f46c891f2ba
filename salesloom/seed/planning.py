"""Quota planning and customer assignments for sales reps."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit, zeroifnull

from salesloom.functions.dates import quarter_end, quarter_start
from salesloom.functions.money import gross_sum
from salesloom.operators.dealing import assign_round_robin
from salesloom.operators.ordering import with_row_numbers
from salesloom.sources.schema import ASSIGNMENTS
from salesloom.sources.star import Source, Star, open_star
from salesloom.sources.store import TableStore

QUOTA_YEARS = (2022, 2024)


def rep_quarters(star: Star, first_year: int, last_year: int) -> DataFrame:
    """Return ``period_start`` and ``period_end`` for each rep and quarter in the year range."""
    years = range(first_year, last_year + 1)
    start_dates = [date(year, month, 1) for year in years for month in (1, 4, 7, 10)]
    period_start = explode(lit(start_dates).cast("array<date>")).alias("period_start")
    grid = star.reps.select("sales_rep_id", period_start)
    return grid.withColumn("period_end", quarter_end("period_start"))


def quota_grid(
    spark: SparkSession,
    source: Source,
    *,
    first_year: int = QUOTA_YEARS[0],
    last_year: int = QUOTA_YEARS[1],
) -> DataFrame:
    """Summarize quotas by rep and start quarter, keeping empty quarters to show missing quotas."""
    star = open_star(spark, source)
    quotas = star.quotas.groupBy(
        "sales_rep_id", quarter_start("period_start").alias("period_start")
    ).agg(
        count("*").alias("quota_rows"), gross_sum("quota_amount").alias("quota_amount")
    )
    return (
        rep_quarters(star, first_year, last_year)
        .join(quotas, ["sales_rep_id", "period_start"], "left")
        .withColumn("quota_rows", zeroifnull("quota_rows"))
    )


def assignment_round_robin(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    start_date: date = date(2022, 1, 1),
) -> DataFrame:
    """Assign all customers to reps round-robin and publish a new assignment table under ``target``.

    Customers and reps are ordered by ascending ID. Assignments are open-ended and have
    consecutive IDs starting at 1.
    """
    assignments = assign_customers_round_robin(open_star(spark, source), start_date)
    return TableStore(spark, target).publish(ASSIGNMENTS.name, assignments)


def assign_customers_round_robin(
    star: Star, start_date: date, share_of_reps: float = 1.0
) -> DataFrame:
    """Create one open-ended assignment per customer, selecting reps round-robin."""
    customers = with_row_numbers(star.customers, "customer_id", "assignment_id")
    reps = star.reps.select("sales_rep_id")
    assignments = assign_round_robin(
        customers, col("assignment_id") - 1, reps, "sales_rep_id", share_of_reps
    )
    return ASSIGNMENTS.conform(assignments.withColumn("start_date", lit(start_date)))
