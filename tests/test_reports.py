"""Example-based report tests covering join fan-out, boundaries, parameters and sort order."""

from datetime import date
from decimal import Decimal

import pytest

from salesloom import Star
from salesloom.catalog import QUERIES
from salesloom.functions.dates import Calendar
from salesloom.sources import schema
from tests.support.tables import write_star


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> Star:
    """Build a dataset where customer 1 orders on two 2024 quota boundaries, customer 2 in 2025."""
    line = {"quantity": 2, "unit_price": 100, "discount": 0}
    q1_quota = {
        "period_start": "2024-01-01",
        "period_end": "2024-03-31",
        "quota_amount": 1000,
    }
    tables = {
        schema.REGIONS: [{"country": "Italy"}],
        schema.CATEGORIES: [{}],
        schema.REPS: [
            {"full_name": "First"},
            {"sales_rep_id": 2, "full_name": "Second"},
        ],
        schema.CUSTOMERS: [{"tier": "Silver", "credit_limit": 10}, {"customer_id": 2}],
        schema.PRODUCTS: [
            {"unit_cost": 70, "list_price": 100, "is_active": True},
            {
                "product_id": 2,
                "unit_cost": "69.95",
                "list_price": 100,
                "is_active": True,
            },
        ],
        schema.ORDERS: [
            {"order_date": "2024-01-01", "shipping_date": "2024-01-15"},
            {"order_id": 2, "order_date": "2024-02-29", "shipping_date": "2024-03-15"},
            {"order_id": 3, "order_date": "2025-01-10", "customer_id": 2},
        ],
        schema.LINES: [
            line,
            {**line, "line_item_id": 2, "product_id": 2},
            {**line, "line_item_id": 3, "order_id": 2, "discount": "0.25"},
            {**line, "line_item_id": 4, "order_id": 3, "discount": None},
        ],
        schema.RETURNS: [{}, {"return_id": 2}],
        schema.QUOTAS: [
            q1_quota,
            {**q1_quota, "quota_id": 2, "sales_rep_id": 2},
            {
                **q1_quota,
                "quota_id": 3,
                "period_start": "2024-02-01",
                "period_end": "2024-02-29",
            },
        ],
        schema.ASSIGNMENTS: [
            {"end_date": "2024-02-29"},
            {"assignment_id": 2, "sales_rep_id": 2, "start_date": "2024-02-29"},
        ],
    }
    return Star(spark, write_star(tmp_path_factory.mktemp("shop"), tables))


def values(star: Star, query: str, columns: str, **options) -> list:
    rows = QUERIES[query](star.spark, star, **options).select(columns.split()).collect()
    return sorted(row[0] if len(row) == 1 else tuple(row) for row in rows)


def test_returns_join_on_order_fans_out_unless_corrected(shop):
    columns = "total_units_sold total_units_returned"
    assert values(shop, "summary_customer_returns", columns) == [(2, None), (10, 4)]
    assert values(shop, "customer_returns_corrected", columns) == [(2, 0), (6, 2)]


def test_exec_summary_counts_revenue_once_per_rep_with_quota(shop):
    for query, revenue in (("exec_summary", 800), ("exec_summary_corrected", 400)):
        assert values(shop, query, "month total_revenue")[0] == (
            date(2024, 1, 1),
            revenue,
        )


def test_quota_period_bounds_are_inclusive(shop):
    assert values(shop, "quota_attainment_corrected", "revenue") == [0, 150, 550]
    assert values(shop, "low_attainment_reps", "revenue quota", min_revenue=700) == [
        (700, 4000)
    ]
    assert (
        values(shop, "low_attainment_reps", "revenue", min_revenue=0, share_below=0.175)
        == []
    )


@pytest.mark.parametrize(
    ("query", "column", "options", "expected"),
    [
        ("high_margin_products", "margin_percent", {}, [Decimal("30.1")]),
        ("high_margin_products", "product_id", {"margin_above": 0.2999}, [1, 2]),
        ("delayed_orders", "order_id", {"country": "Italy"}, [2]),
        ("delayed_orders", "order_id", {"country": "Italy", "days_above": 13}, [1, 2]),
        ("inactive_customers", "customer_id", {"as_of": date(2024, 8, 31)}, []),
        ("inactive_customers", "customer_id", {"as_of": date(2024, 9, 1)}, [1]),
        ("reps_without_assignment", "full_name", {"as_of": date(2024, 8, 31)}, []),
        (
            "reps_without_assignment",
            "full_name",
            {"as_of": date(2024, 9, 1)},
            ["First"],
        ),
        ("rep_scorecard", "revenue_qtd", {"as_of": date(2024, 4, 1)}, [550, 550]),
        ("rank_reps_in_region", "revenue", {"as_of": date(2024, 4, 1)}, [2 * 550]),
        ("rank_reps_in_region", "revenue", {"as_of": date(2022, 1, 1)}, []),
        ("rank_reps_corrected", "attainment", {"as_of": date(2024, 4, 1)}, [0.275]),
        ("top_customers_lifetime", "customer_id", {"top": 1}, [1]),
        ("product_name_keywords", "product_id", {"keywords": []}, []),
        ("quota_grid", "quota_rows", {"first_year": 2024}, [0, 0, 0, 0, 0, 0, 1, 2]),
    ],
)
def test_threshold_and_date_boundaries(shop, query, column, options, expected):
    assert values(shop, query, column, **options) == expected


@pytest.mark.parametrize(
    ("query", "options"),
    [("returns_line_sample", {"share": 8})],
)
def test_invalid_options_raise_value_error(shop, query, options):
    with pytest.raises(ValueError):
        QUERIES[query](shop.spark, shop, **options)


def test_custom_calendar_filters_orders(spark, shop):
    star = Star(
        spark, shop.folder, calendar=Calendar(date(2024, 1, 2), date(2024, 12, 31))
    )
    assert values(star, "kpi_gross_revenue", "month gross_revenue") == [(2, 200)]


@pytest.mark.parametrize(
    ("query", "order"),
    {
        "gold_high_credit_customers": "-credit_limit",
        "high_margin_products": "-margin_percent",
        "top_customers_lifetime": "-lifetime_value customer_id",
        "top_reps_lifetime": "-total_revenue sales_rep_id",
        "kpi_gross_revenue": "year month country",
        "kpi_top_products": "-total_revenue product_name",
        "top_three_customers_per_country": "country -revenue customer_id",
        "monthly_trend_by_country": "country year month",
    }.items(),
)
def test_reports_are_sorted_with_nulls_last(spark, sample, query, order):
    rows = QUERIES[query](spark, sample).collect()

    def sort_key(row) -> list:
        fields = ((key, row[key.lstrip("-")]) for key in order.split())
        return [
            (value is None, -(value or 0)) if key[0] == "-" else value
            for key, value in fields
        ]

    assert len(rows) > 1 and rows == sorted(rows, key=sort_key)


def test_attainment_threshold_uses_sub_cent_precision(spark, tmp_path):
    lines = [("1999.99", 0), ("0.01", "0.01")]
    tables = {
        schema.REPS: [{}],
        schema.ORDERS: [{}],
        schema.QUOTAS: [{"quota_amount": 1250}],
        schema.LINES: [
            {"line_item_id": line_item_id, "unit_price": price, "discount": discount}
            for line_item_id, (price, discount) in enumerate(lines)
        ],
    }
    star = Star(spark, write_star(tmp_path, tables))
    assert values(star, "low_attainment_reps", "revenue") == [Decimal("1999.9999")]


def test_report_date_does_not_overflow_on_max_date(spark, tmp_path):
    tables = {
        schema.CUSTOMERS: [{}, {"customer_id": 2}],
        schema.ORDERS: [{"order_date": date.max}, {"order_id": 2, "customer_id": 2}],
    }
    star = Star(spark, write_star(tmp_path, tables))
    assert values(star, "inactive_customers", "customer_id") == [2]
