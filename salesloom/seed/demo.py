"""Populate an empty warehouse with synthetic data for trying out reports or sizing a cluster."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salesloom.operators.stack import row_counts
from salesloom.seed import demo_dimensions, demo_facts
from salesloom.sources import schema
from salesloom.sources.star import Star
from salesloom.sources.store import TableStore
from salesloom.warehouse.calendar_days import store_calendar
from salesloom.warehouse.layout import store_table
from salesloom.warehouse.load import STATIC_TABLES, with_defaults
from salesloom.warehouse.maintenance import capped_lines

# Row counts at scale factor 1.
PRODUCTS = 200
REPS = 50
CUSTOMERS = 500
AD_HOC_ORDERS = 1000
REGULAR_CUSTOMERS = 5
SMALL_CUSTOMERS = 40


def demo_warehouse_build(
    spark: SparkSession, *, target: str, scale: int = 1, seed: int = 0
) -> DataFrame:
    """Publish a complete, valid synthetic star schema under ``target`` and return its row counts.

    Output is deterministic for a given scale and seed. The data includes cases for the reports to
    detect: inactive customers, reps and products, late shipments, and low-spend repeat customers.
    """
    store, star = TableStore(spark, target), Star(spark)
    store_calendar(store, star.calendar)
    for table, build in _get_table_builders(scale, seed).items():
        if table in STATIC_TABLES and store.has_rows(table.name):
            stored = store.read(table.name)
        else:
            stored = store_table(
                store, table, with_defaults(table, table.conform(build(star)))
            )
        star = star.with_stored({table.name: stored})
    return row_counts(
        star.stored.values(), [{"table_name": name} for name in star.stored]
    )


def _get_table_builders(
    scale: int, seed: int
) -> dict[schema.Table, Callable[[Star], DataFrame]]:
    """Return the builder function for each table, in dependency order."""

    def build_lines(star: Star) -> DataFrame:
        lines = schema.LINES.conform(demo_facts.lines(star, seed))
        return capped_lines(
            star.with_stored({schema.LINES.name: lines}), SMALL_CUSTOMERS * scale
        )

    return {
        schema.REGIONS: demo_dimensions.regions,
        schema.CATEGORIES: demo_dimensions.categories,
        schema.PRODUCTS: partial(
            demo_dimensions.products, count=PRODUCTS * scale, seed=seed
        ),
        schema.REPS: partial(demo_dimensions.reps, count=REPS * scale, seed=seed),
        schema.CUSTOMERS: partial(
            demo_dimensions.customers, count=CUSTOMERS * scale, seed=seed
        ),
        schema.ORDERS: partial(
            demo_facts.orders,
            count=AD_HOC_ORDERS * scale,
            regulars=REGULAR_CUSTOMERS * scale,
            seed=seed,
        ),
        schema.LINES: build_lines,
        schema.RETURNS: partial(demo_facts.returns, seed=seed),
        schema.QUOTAS: partial(demo_facts.quotas, seed=seed),
        schema.ASSIGNMENTS: demo_facts.assignments,
        schema.PROMOTIONS: partial(demo_facts.promotions, seed=seed),
    }
