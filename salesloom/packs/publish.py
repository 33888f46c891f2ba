"""The job that runs whole packs of reports and delivers each result."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesloom.operators.stack import row_counts
from salesloom.packs import alerts, analytics, business, joined, kpis
from salesloom.plans.dimensions import product_lines
from salesloom.plans.quotas import line_weighted_quotas
from salesloom.plans.returns import units_per_price
from salesloom.plans.revenue import (
    all_order_totals,
    customer_revenue,
    product_revenue,
    region_month_revenue,
)
from salesloom.session import run_concurrently
from salesloom.sources.star import Query, Source, open_star, run_as_of
from salesloom.sources.store import TableStore

PACKS: dict[str, tuple[Query, ...]] = {
    "business": (
        business.gold_high_credit_customers,
        business.open_orders_latest_q3,
        business.high_margin_products,
        business.reps_without_assignment,
        business.product_name_keywords,
        business.delayed_orders,
        business.top_customers_lifetime,
        business.inactive_customers,
        business.products_no_sales,
        business.top_reps_lifetime,
        kpis.kpi_gross_revenue,
        kpis.kpi_net_revenue,
        kpis.kpi_gross_margin_pct,
        kpis.kpi_avg_order_value,
        kpis.kpi_return_rate,
        kpis.kpi_quota_attainment,
        kpis.kpi_order_frequency,
        kpis.kpi_top_products,
        alerts.low_margin_or_high_return_categories,
        alerts.low_attainment_reps,
        alerts.frequent_low_value_customers,
    ),
    "joined": (
        joined.order_summary_full,
        joined.orphan_customers,
        joined.rep_customer_mismatch,
        joined.revenue_by_geography,
        joined.revenue_by_region,
        joined.revenue_by_customer,
        joined.cost_vs_price,
        joined.unordered_active_products_12m,
        joined.rep_performance_12m,
        joined.top_customers_12m,
    ),
    "analytics": (
        analytics.rfm_segmentation,
        analytics.mom_revenue,
        analytics.monthly_trend_by_country,
        analytics.running_total_quarter,
        analytics.rank_reps_in_region,
        analytics.top_customer_per_country,
        analytics.top_three_customers_per_country,
        analytics.products_never_in_high_rev_regions,
    ),
}
# What several reports of a pack have in common, besides the totals of each order.
SHARED_AGGREGATES = {
    "business": (
        customer_revenue,
        product_revenue,
        line_weighted_quotas,
        region_month_revenue,
        units_per_price,
    ),
    "joined": (customer_revenue, product_lines),
    "analytics": (region_month_revenue,),
}


def report_packs_publish(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    packs: Sequence[str] = tuple(PACKS),
    as_of: date | None = None,
) -> DataFrame:
    """Write every report of the packs to its own folder under ``target``, and count its rows.

    Joins and totals that several reports start from are computed once. Each report is replaced as
    a whole, so running the job again completes a run that was stopped.
    """
    if not packs or not set(packs) <= set(PACKS):
        raise ValueError(f"packs must be some of {', '.join(PACKS)}, not {list(packs)}")
    star = open_star(spark, source).with_materialized(all_order_totals)
    star = star.with_materialized(
        *(plan for pack in packs for plan in SHARED_AGGREGATES[pack])
    )
    store = TableStore(spark, target)

    def deliver(report: Query) -> DataFrame:
        return store.publish(report.__name__, run_as_of(report, star, as_of))

    pack_of = {report: pack for pack in packs for report in PACKS[pack]}
    labels = [
        {"report_name": report.__name__, "pack": pack}
        for report, pack in pack_of.items()
    ]
    return row_counts(run_concurrently(spark, deliver, pack_of), labels)
