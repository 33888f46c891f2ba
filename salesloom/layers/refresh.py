"""Refresh job that publishes all three reporting tiers."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salesloom.layers import detail, reports, summary
from salesloom.layers.totals import (
    customer_totals,
    order_sales,
    product_totals,
    returned_sales,
)
from salesloom.operators.stack import row_counts
from salesloom.session import run_concurrently
from salesloom.sources.star import Query, Source, Star, open_star, run_as_of
from salesloom.sources.store import TableStore

DETAIL_TIER = (detail.base_sales, detail.base_returns)
SUMMARY_TIER = (
    summary.summary_sales,
    summary.summary_sales_category,
    summary.summary_customer,
    summary.summary_customer_returns,
    summary.summary_product,
    summary.summary_product_returns,
    summary.summary_returns,
    summary.summary_rep_period,
    summary.summary_quota_quarter,
)
REPORT_TIER = (
    reports.exec_summary,
    reports.customer_360,
    reports.product_performance,
    reports.rep_scorecard,
    reports.monthly_trend,
    reports.returns_analysis,
)
TIERS = {1: DETAIL_TIER, 2: SUMMARY_TIER, 3: REPORT_TIER}


def reporting_layers_refresh(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    database: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Rebuild the 17 relations of the three tiers under ``target`` and return their row counts.

    All relations use the same input file listing, and each tier reads the previous tier's stored
    output. Each relation is fully overwritten, so an interrupted run can be completed by rerunning.
    The relations can then be queried by name in this session, or in any session if ``database``
    is set.
    """
    store = TableStore(spark, target, database)
    publish = partial(_publish_tier, store=store, as_of=as_of)
    star = publish(open_star(spark, source), DETAIL_TIER)
    star = star.with_materialized(order_sales, returned_sales)
    star = star.with_materialized(customer_totals, product_totals)
    star = publish(star, SUMMARY_TIER)
    star = publish(star, REPORT_TIER)
    tier_by_query = {
        query: tier_number for tier_number, tier in TIERS.items() for query in tier
    }
    labels = [
        {"relation_name": query.__name__, "tier": tier}
        for query, tier in tier_by_query.items()
    ]
    return row_counts(map(star.view, tier_by_query), labels)


def _publish_tier(
    star: Star, tier: tuple[Query, ...], store: TableStore, as_of: date | None
) -> Star:
    def publish(query: Query) -> tuple[str, DataFrame]:
        published_df = store.publish(query.__name__, run_as_of(query, star, as_of))
        published_df.createOrReplaceTempView(query.__name__)
        return query.__name__, published_df

    return star.with_stored(dict(run_concurrently(star.spark, publish, tier)))
