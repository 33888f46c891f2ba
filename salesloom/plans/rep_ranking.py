"""Revenue and ranking steps for rep rankings. Each report adds its own quota between the two."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg

from salesloom.functions.dates import date_literal, in_quarter_of, year_and_quarter
from salesloom.functions.ratios import ratio
from salesloom.operators.joins import join_summary
from salesloom.operators.ordering import with_rank
from salesloom.plans.dimensions import with_rep_region
from salesloom.plans.revenue import order_totals, aggregate_orders
from salesloom.sources.scratch import materialized
from salesloom.sources.star import Star


def latest_quarter_revenue(star: Star, as_of: date | None) -> DataFrame:
    """Return ``net`` per rep with orders in the last calendar quarter starting before ``as_of``."""
    latest_date = date_literal(
        star.calendar.latest_up_to(star.last_reported_day(as_of))
    )
    in_quarter = in_quarter_of(latest_date, "order_date") & star.calendar.holds(
        "order_date"
    )
    orders = order_totals(star, in_quarter)
    return aggregate_orders(orders, "sales_rep_id", *year_and_quarter(latest_date))


def rank_by_attainment(star: Star, reps: DataFrame) -> DataFrame:
    """Rank reps within each region by ``revenue`` / ``quota`` and add the regional average."""
    rep_attainment = materialized(
        with_rep_region(reps, star)
        .select("sales_rep_id", "full_name", "region_name", "revenue", "quota")
        .withColumn("attainment", ratio("revenue", "quota"))
    )
    averages = rep_attainment.groupBy("region_name").agg(
        avg("attainment").alias("region_avg")
    )
    ranked = with_rank(rep_attainment, ["region_name"], "attainment", "rank_in_region")
    return join_summary(ranked, averages, "region_name").select(
        *ranked.columns, "region_avg"
    )
