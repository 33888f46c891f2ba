"""Tests that totals computed by different queries reconcile exactly."""

import pytest
from pyspark.sql import functions as F

from salesloom import Star
from salesloom.catalog import QUERIES


@pytest.fixture(scope="module")
def star(spark, small_sample) -> Star:
    return Star(spark, small_sample)


def total(star: Star, query: str, column: str, condition: str = "true"):
    return (
        QUERIES[query](star.spark, star).filter(condition).agg(F.sum(column)).first()[0]
    )


def test_revenue_reconciles_across_sales_breakdowns(star):
    revenue = total(star, "base_sales", "net_price")
    assert total(star, "summary_sales", "total_revenue") == revenue
    assert total(star, "summary_sales_category", "total_revenue") == revenue
    assert total(star, "summary_customer", "lifetime_revenue") == revenue
    assert total(star, "summary_product", "revenue") == revenue
    assert total(star, "exec_summary_corrected", "total_revenue") == revenue
    assert (
        total(star, "dq_unreported_lines", "net_amount", "verdict = 'reported'")
        == revenue
    )


def test_reported_and_unreported_lines_sum_to_source_count(star):
    assert total(star, "dq_unreported_lines", "line_count") == star.lines.count()


def test_corrected_refunds_reconcile_by_customer_product_and_month(star):
    queries = (
        "customer_returns_corrected",
        "product_returns_corrected",
        "returns_by_sale_month",
    )
    assert len({total(star, query, "total_return_value") for query in queries}) == 1


def test_quarterly_quotas_sum_to_source_total(star):
    expected = star.quotas.agg(F.sum("quota_amount")).first()[0]
    assert total(star, "summary_quota_quarter", "quota_amount") == expected
