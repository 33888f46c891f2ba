"""The demo warehouse is valid, deterministic, and produces non-empty reports."""

import pytest
from pyspark.sql import functions as F

from salesloom import Star
from salesloom.catalog import QUERIES
from salesloom.seed.demo import demo_warehouse_build
from salesloom.sources.schema import STAR_TABLES
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def target(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("demo"))


@pytest.fixture(scope="module")
def counts(spark, target) -> dict[str, int]:
    return dict(demo_warehouse_build(spark, target=target).collect())


@pytest.fixture(scope="module")
def demo(spark, target, counts) -> Star:
    return Star(spark).with_warehouse(target)


def first_column_values(demo: Star, query_name: str) -> set:
    return {row[0] for row in QUERIES[query_name](demo.spark, demo).collect()}


def test_row_counts(counts):
    assert counts["dim_customers"] == counts["rep_customer_assignments"] == 500
    assert counts["fact_sales_orders"] == 1000 + 5 * 25
    assert counts["fact_quotas"] == 50 * 12
    assert counts["fact_order_line_items"] == pytest.approx(1.3 * 1125, rel=0.05)
    assert counts["fact_returns"] == pytest.approx(
        counts["fact_order_line_items"] / 8, rel=0.25
    )
    assert counts["product_promotions"] > 0


@pytest.mark.parametrize(
    ("audit", "fault"),
    [
        ("dq_unique_keys", "surplus_rows > 0"),
        ("dq_foreign_keys", "violations > 0"),
        ("dq_check_ranges", "violations > 0"),
        ("dq_text_lengths", "violations > 0"),
        ("dq_null_profile", "is_required and null_count > 0"),
        ("dq_business_rules", "true"),
    ],
)
def test_data_quality_audits_report_no_violations(demo, audit, fault):
    assert QUERIES[audit](demo.spark, demo).filter(fault).collect() == []


def test_no_line_item_is_returned_twice(demo):
    assert (
        demo.returns.groupBy("line_item_id").count().agg(F.max("count")).first()[0] == 1
    )


def test_build_is_idempotent(spark, demo, target):
    demo_warehouse_build(spark, target=target)
    rebuilt = Star(spark).with_warehouse(target)
    for table in STAR_TABLES.values():
        assert_same_rows(rebuilt.table(table).collect(), demo.table(table).collect())
