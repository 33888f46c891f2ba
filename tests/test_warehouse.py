"""Tests for the persisted output and idempotency of the warehouse jobs."""

import pytest
from pyspark.sql.functions import lit

from salesloom import Star, TableStore
from salesloom.layers.summary import summary_sales
from salesloom.quality.constraints import (
    dq_check_ranges,
    dq_foreign_keys,
    dq_unique_keys,
)
from salesloom.sources import schema
from salesloom.warehouse.deliveries import feed_incremental_load
from tests.support.tables import write_star

DIMENSIONS = dict.fromkeys(
    (schema.REGIONS, schema.CATEGORIES, schema.REPS, schema.CUSTOMERS, schema.PRODUCTS),
    [{}],
)
ID_COLUMNS = ("order_id", "line_item_id", "customer_id", "sales_rep_id", "product_id")
ENTRY = {
    **dict.fromkeys(ID_COLUMNS, 1),
    "order_date": "2026-12-01",
    "quantity": 2,
    "unit_price": 5,
}


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, tmp_path / "warehouse")


def test_reports_use_stored_amounts(spark, tmp_path):
    tables = {**DIMENSIONS, schema.ORDERS: [{}], schema.LINES: [{"discount": 0}]}
    star = Star(spark, write_star(tmp_path, tables))
    stored_lines_df = star.lines.withColumn("net_price", lit(7).cast("decimal(28,4)"))
    summary_df = summary_sales(
        spark, star.with_stored({schema.LINES.name: stored_lines_df})
    )
    assert summary_df.first().total_revenue == 7
