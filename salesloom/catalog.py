"""Registry of all queries and jobs by name, used by the CLI and schedulers."""

from salesloom.insights import (
    backlog,
    baskets,
    bridge,
    categories,
    corrected,
    customers,
    estimates,
    promotions,
)
from salesloom.layers.refresh import (
    DETAIL_TIER,
    REPORT_TIER,
    SUMMARY_TIER,
    reporting_layers_refresh,
)
from salesloom.layers.views import catalog_views_publish
from salesloom.models import clusters, forecast, inactivity, return_risk
from salesloom.packs.joined import order_summary_export
from salesloom.packs.publish import PACKS, report_packs_publish
from salesloom.quality import constraints, coverage, plausibility
from salesloom.seed import planning, samples
from salesloom.sources.star import Query
from salesloom.streaming import entries, order_status, sales
from salesloom.warehouse import (
    calendar_days,
    deliveries,
    history,
    load,
    maintenance,
    nightly,
    staging,
)

GROUPS: dict[str, tuple[Query, ...]] = {
    "warehouse": (
        load.warehouse_full_load,
        calendar_days.calendar_build,
        maintenance.line_amounts_build,
        maintenance.line_price_cap_update,
        maintenance.order_total_backfill,
        staging.staged_entries_validate,
        staging.staged_orders_merge,
        staging.staged_lines_merge,
        deliveries.feed_incremental_load,
        history.order_history_build,
        history.assignment_timeline_build,
        nightly.warehouse_nightly_run,
    ),
    "publishing": (
        reporting_layers_refresh,
        catalog_views_publish,
        report_packs_publish,
        order_summary_export,
    ),
    "detail tier": DETAIL_TIER,
    "summary tier": SUMMARY_TIER,
    "report tier": REPORT_TIER,
    **{f"{pack} pack": reports for pack, reports in PACKS.items()},
    "audits": (
        constraints.dq_unique_keys,
        constraints.dq_foreign_keys,
        constraints.dq_check_ranges,
        constraints.dq_null_profile,
        constraints.dq_defaults,
        constraints.dq_text_lengths,
        plausibility.dq_business_rules,
        plausibility.dq_duplicate_orders,
        coverage.dq_unreported_lines,
    ),
    "insights": (
        corrected.exec_summary_corrected,
        corrected.customer_returns_corrected,
        corrected.product_returns_corrected,
        corrected.returns_by_sale_month,
        corrected.quota_attainment_corrected,
        corrected.rank_reps_corrected,
        corrected.monthly_trend_corrected,
        promotions.promotion_uplift,
        backlog.order_status_pivot,
        backlog.order_backlog_daily,
        bridge.revenue_bridge,
        customers.customer_cohort_retention,
        customers.customer_master_match,
        baskets.products_bought_together,
        categories.category_tree_rollup,
        estimates.approx_active_customers,
        estimates.approx_order_value_quantiles,
    ),
    "plans and samples": (
        planning.quota_grid,
        planning.assignment_round_robin,
        samples.returns_line_sample,
        samples.returns_category_sample,
    ),
    "streams": (
        entries.stream_entries_ingest,
        order_status.stream_order_status,
        sales.stream_summary_sales,
    ),
    "models": (
        clusters.rfm_clusters,
        return_risk.return_risk_model,
        inactivity.customer_inactivity_model,
        forecast.revenue_forecast,
    ),
}

QUERIES: dict[str, Query] = {
    query.__name__: query for group in GROUPS.values() for query in group
}
