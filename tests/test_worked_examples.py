"""Test reports against hand-calculated results for a small sample dataset."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from salesloom.catalog import QUERIES
from salesloom.functions.money import prorate_amount
from salesloom.sources import schema
from tests.support.compare import assert_same_rows
from tests.support.tables import write_star

day = date.fromisoformat
JAN, FEB, MAR, AUG = (date(2024, month, 1) for month in (1, 2, 3, 8))
NEXT_JAN = date(2025, 1, 1)


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


TABLES = {
    schema.REGIONS: rows(
        "region_id country region_name",
        (1, "Italy", "North"),
        (2, "Italy", "South"),
        (3, "Spain", "North"),
    ),
    schema.CATEGORIES: rows(
        "category_id category_name parent_category_id",
        (1, "Tools", None),
        (2, "Saws", 1),
        (3, "Stray", 9),
    ),
    schema.REPS: rows("sales_rep_id full_name region_id", (1, "Ada", 1), (2, "Bo", 3)),
    schema.CUSTOMERS: rows(
        "customer_id customer_name region_id tier",
        (1, "Uno", 1, "Gold"),
        (2, "Due", 2, "Silver"),
        (3, "Tres", 3, "Gold"),
        (8, "Idle", 1, "Gold"),
    ),
    schema.PRODUCTS: rows(
        "product_id sku product_name category_id unit_cost",
        (1, "H", "Hammer", 1, 6),
        (2, "S", "Saw", 2, 4),
        (3, "N", "Nail", 1, "2.5"),
    ),
    schema.ORDERS: rows(
        "order_id customer_id sales_rep_id order_date shipping_date status",
        (1, 1, 1, "2024-01-10", "2024-01-26", "Closed"),
        (2, 2, 1, "2024-01-10", None, None),
        (3, 1, 1, "2024-03-31", "2024-03-31", " closed "),
        (4, 3, 2, "2024-08-01", None, "Pending"),
        (5, 3, 2, "2024-08-01", None, "Partially Delivered"),
        (6, 1, 1, "2025-01-20", None, "Pending"),
        (7, 2, 1, "2025-01-25", None, "Mislaid"),
    ),
    # The net amounts are 20, 15, 100, 54, null, null and 70.
    schema.LINES: rows(
        "line_item_id order_id product_id quantity unit_price discount",
        (1, 1, 1, 2, 10, 0),
        (2, 1, 1, 3, 10, "0.5"),
        (3, 2, 2, 5, 20, 0),
        (4, 3, 2, 3, 20, "0.1"),
        (5, 4, 3, 10, 5, None),
        (6, 5, 3, 10, 5, None),
        (7, 6, 1, 7, 10, 0),
    ),
    schema.RETURNS: rows(
        "return_id line_item_id return_date return_amount reason",
        (1, 1, "2024-01-20", 10, "Broken"),
        (2, 1, "2024-02-02", None, None),
        (3, 99, "2024-02-02", 5, "Broken"),
    ),
    schema.QUOTAS: rows(
        "quota_id sales_rep_id period_start period_end quota_amount",
        (1, 1, "2024-01-01", "2024-03-31", 100),
        (2, 1, "2024-03-31", "2024-12-31", 50),
        (3, 2, "2024-07-01", "2024-09-30", 10),
    ),
    schema.ASSIGNMENTS: rows(
        "assignment_id sales_rep_id start_date end_date",
        (1, 1, "2023-01-01", None),
        (2, 2, "2024-03-01", "2024-03-31"),
    ),
    schema.PROMOTIONS: rows(
        "product_id start_date end_date", (2, "2024-02-20", "2024-03-31")
    ),
}

EXPECTED = {
    "base_returns": [
        (1, day("2024-01-20"), 1, 1, 1, 2, 1, 10, "Broken"),
        (2, day("2024-02-02"), 1, 1, 1, 2, 1, None, None),
    ],
    "summary_product_returns": [(1, (2 + 3) * 2 + 7, 4), (2, 8, None), (3, 20, None)],
    "summary_rep_period": [
        (1, "Ada", "North", 2024, 1, 89, 1),
        (1, "Ada", "South", 2024, 1, 100, 1),
        (1, "Ada", "North", 2025, 1, 70, 1),
        (2, "Bo", "North", 2024, 3, None, 1),
    ],
    "customer_360": [
        (1, "Uno", 159, 3, day("2025-01-20"), 53, 100 * 4 / 20, "Bo", 5, 3, 2, "New"),
        (2, "Due", 100, 1, day("2024-01-10"), 100, None, None, 1, 2, 2, "Lost"),
        (3, "Tres", None, 2, AUG, None, None, None, 3, 2, 2, "New"),
    ],
    "product_performance": [
        (1, "H", "Hammer", "Tools", 12, 105, 100 * 33 / 105, 100 * 4 / 17, 1),
        (2, "S", "Saw", "Saws", 8, 154, 100 * 122 / 154, None, 1),
        (3, "N", "Nail", "Tools", 20, None, None, None, 2),
    ],
    "monthly_trend": [
        ("Italy", "North", JAN, 35, 1, 35, None, None),
        ("Italy", "South", JAN, 100, 1, 100, 35, 100 * 65 / 35),
        ("Italy", "North", MAR, 54, 1, 54, 100, -46),
        ("Italy", "North", NEXT_JAN, 70, 1, 70, 54, 100 * 16 / 54),
        ("Spain", "North", AUG, None, 2, None, None, None),
    ],
    "monthly_trend_corrected": [
        ("Italy", "North", JAN, 35, None, None, None, None),
        ("Italy", "South", JAN, 100, None, None, None, None),
        ("Italy", "North", MAR, 54, None, None, None, None),
        ("Italy", "North", NEXT_JAN, 70, None, None, 35, 100),
        ("Spain", "North", AUG, None, None, None, None, None),
    ],
    "returns_analysis": [
        ("Tools", "Italy", "Broken", JAN, 2, 2, 5, 40, 20),
        ("Tools", "Italy", None, FEB, 2, 2, None, None, 0),
    ],
    "open_orders_latest_q3": [
        (4, "Tres", AUG, "Pending", 50),
        (5, "Tres", AUG, "Partially Delivered", 50),
    ],
    "kpi_net_revenue": [
        (2024, 1, 1, 35),
        (2024, 1, 2, 154),
        (2024, 3, 1, None),
        (2025, 1, 1, 70),
    ],
    "kpi_gross_margin_pct": [(1, 100 * 33 / 105), (2, 100 * 122 / 154)],
    "kpi_avg_order_value": [
        (1, 1, (35 + 70) / 2),
        (1, 3, 54),
        (2, 1, 100),
        (3, 8, None),
    ],
    "kpi_return_rate": [("Hammer", 100 * 2 / (2 * 2 + 3 + 7)), ("Saw", 0), ("Nail", 0)],
    "kpi_quota_attainment": [(1, 100 * (189 + 54) / (4 * 100 + 50)), (2, None)],
    "kpi_order_frequency": [(1, "Gold", 3), (2, "Silver", 2), (3, "Gold", 2)],
    "low_margin_or_high_return_categories": [(1, (4 * 40 + 2 * 50) / 6, 100 * 2 / 34)],
    "mom_revenue": [
        ("Italy", 2024, 1, 135, None, None, None),
        ("Italy", 2024, 3, 54, 135, -81, -0.6),
        ("Italy", 2025, 1, 70, 54, 16, 16 / 54),
        ("Spain", 2024, 8, None, None, None, None),
    ],
    "running_total_quarter": [
        ("North", 2024, 1, 1, 35, 35),
        ("North", 2024, 1, 2, 100, 135),
        ("North", 2024, 1, 3, 54, 189),
        ("North", 2024, 3, 4, None, None),
        ("North", 2024, 3, 5, None, None),
        ("North", 2025, 1, 6, 70, 70),
    ],
    "top_customer_per_country": [(1, "Uno", "Italy", "Gold", 70, 1)],
    "dq_duplicate_orders": [(5, 3, AUG, 4, 2)],
    "promotion_uplift": [(1, 2, 3, 5, 54, 100, -40)],
    "order_status_pivot": [
        ("Italy", JAN, 1, 0, 0, 0, 1, 0, 0, 2),
        ("Italy", MAR, 0, 0, 0, 0, 1, 0, 0, 1),
        ("Italy", NEXT_JAN, 1, 0, 0, 0, 0, 0, 1, 2),
        ("Spain", AUG, 1, 0, 1, 0, 0, 0, 0, 2),
    ],
    "category_tree_rollup": [
        (1, "Tools", 1, 0, 2, 105, 259),
        (2, "Saws", 1, 1, 1, 154, 154),
        (3, "Stray", None, None, 1, 0, 0),
    ],
    "assignment_round_robin": [
        (assignment_id, rep_id, customer_id, day("2022-01-01"), None)
        for assignment_id, rep_id, customer_id in [
            (1, 1, 1),
            (2, 2, 2),
            (3, 1, 3),
            (4, 2, 8),
        ]
    ],
    "assignment_timeline_build": [
        (1, 1, day("2023-01-01"), day("2024-02-29"), 1, 35),
        (1, 2, MAR, day("2024-03-31"), 1, 54),
        (1, 1, day("2024-04-01"), None, 1, 70),
    ],
    "revenue_bridge": [
        (1, 2024, 1, 0, 0, 0, 35, 35),
        (2, 2024, 1, 0, 0, 0, 154, 154),
        (1, 2025, 1, 35, 14, 21, 0, 70),
        (2, 2025, 1, 154, 0, 0, -154, 0),
    ],
}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    source = write_star(tmp_path_factory.mktemp("business"), TABLES)
    return lambda name, **options: QUERIES[name](spark, source, **options)


@pytest.fixture(scope="module")
def results(report):
    """Run the reports concurrently, since a single report leaves most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(lambda query: report(query).collect(), name)
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])


@pytest.mark.parametrize(("limit", "products"), [(123, [3]), (124, [1, 2, 3])])
def test_high_revenue_region_must_exceed_threshold_in_last_year(
    report, limit, products
):
    unsold_df = report("products_never_in_high_rev_regions", revenue_above=limit)
    assert sorted(row.product_id for row in unsold_df.collect()) == products


def test_dq_defaults_counts_defaulted_rows(report):
    defaults_df = report("dq_defaults").select(
        "column_name", "default_value", "defaulted_rows"
    )
    expected = [
        ("status", "Pending", 1),
        ("discount", "0", 2),
        ("is_active", "true", 3),
    ]
    assert_same_rows(defaults_df.collect(), expected)


def test_order_leaves_backlog_on_shipping_date_and_is_overdue_from_day_15(report):
    backlog = {row[:2]: row[2:] for row in report("order_backlog_daily").collect()}
    january = [
        backlog["Italy", date(2024, 1, day_number)]
        for day_number in (9, 10, 24, 25, 26)
    ]
    assert january == [(0, 0, 0), (1, 50, 0), (1, 50, 0), (1, 50, 1), (0, 0, 0)]
    assert max(backlog.items()) == (("Spain", day("2025-01-25")), (2, 100, 2))


def test_cohort_retention_by_month(report):
    retention = {
        row[:2]: row[2:] for row in report("customer_cohort_retention").collect()
    }
    assert len(retention) == 13 + 6 and retention[AUG, 0] == (1, 1, 100, 0, 0)
    assert [retention[JAN, month_offset] for month_offset in (0, 1, 2, 12)] == [
        (2, 2, 100, 135, 67.5),
        (2, 0, 0, 0, 67.5),
        (2, 1, 50, 54, 94.5),
        (2, 2, 100, 70, 129.5),
    ]


def test_rfm_scores_at_band_boundaries(spark, tmp_path):
    # Each case is (days since last order, number of single-line orders, revenue, expected result).
    cases = [
        (0, 1, "0.01", (5, 2, 2, "New")),
        (30, 10, "5000", (5, 5, 5, "Champions")),
        (31, 9, "4999.99", (4, 4, 4, "Champions")),
        (90, 4, "2000", (4, 3, 4, "New")),
        (91, 5, "1999.99", (3, 4, 3, "Loyal")),
        (180, 3, "1000", (3, 3, 3, "New")),
        (181, 3, "999.99", (2, 3, 2, "At Risk")),
        (365, 2, "5", (2, 2, 2, "New")),
        (366, 2, "0", (1, 2, 1, "Lost")),
    ]
    orders, lines = [], []
    for customer_id, (recency_days, order_count, revenue, _) in enumerate(cases):
        for price in [revenue] + [0] * (order_count - 1):
            lines.append((len(orders), len(orders), price, 0))
            orders.append(
                (len(orders), customer_id, NEXT_JAN - timedelta(recency_days))
            )
    tables = TABLES | {
        schema.CUSTOMERS: rows("customer_id", *zip(range(len(cases) + 1))),
        schema.ORDERS: rows("order_id customer_id order_date", *orders),
        schema.LINES: rows("line_item_id order_id unit_price discount", *lines),
    }
    source = write_star(tmp_path, tables)
    expected = [case[-1] for case in cases]
    segments, profiles = (
        [row[-4:] for row in sorted(QUERIES[name](spark, source).collect())]
        for name in ("rfm_segmentation", "customer_360")
    )
    assert segments == [*expected, (1, 1, 1, "Lost")]
    assert profiles == [*expected[:-1], (1, 2, 2, "Lost")]


def test_prorated_amount_is_rounded_only_once(spark):
    cases = [("0.01", 1, 2), ("0.01", -1, 2), ("5000", 1, 1_000_001), ("10", 2, 3)]
    columns = (
        prorate_amount(
            lit(amount).cast("decimal(38,4)"), lit(numerator), lit(denominator)
        )
        for amount, numerator, denominator in cases
    )
    assert spark.range(1).select(*columns).first() == (
        *map(Decimal, "0.01 -0.01 0 6.67".split()),
    )


@pytest.mark.parametrize("min_orders", [2, 3, 4])
def test_large_order_is_counted_without_generating_all_pairs(
    spark, tmp_path, min_orders
):
    baskets = {1: range(1, 30_001), 2: [1, 2, 2, 3], 3: [1, 2], 4: [2], 99: [1, 3]}
    items = [
        (order, product) for order, products in baskets.items() for product in products
    ]
    tables = TABLES | {
        schema.PRODUCTS: rows("product_id", *zip(baskets[1])),
        schema.LINES: rows("order_id product_id", *items),
    }
    source = write_star(tmp_path, tables)
    pairs_df = QUERIES["products_bought_together"](spark, source, min_orders=min_orders)
    expected = [
        (1, 2, 3, 3, 4, 1, 3 / 4, 1),
        (1, 3, 2, 3, 2, 2 / 3, 1, 2 * 4 / (3 * 2)),
        (2, 3, 2, 4, 2, 2 / 4, 1, 1),
    ]
    assert_same_rows(
        pairs_df.collect(), [pair for pair in expected if pair[2] >= min_orders]
    )


def test_customer_matching_is_transitive(spark, tmp_path):
    customers = rows(
        "customer_id customer_code customer_name region_id",
        (5, "A 1", "Über Ltd", 1),
        (4, " a  1", "ΟΔΟΣ", 9),
        (3, "", "über  ltd ", 2),
        (2, " ", "Über Ltd", 3),
        (6, "ΟΔΟΣ", "Uber Ltd", 1),
        (7, "οδος", "ΟΔΟΣ", 9),
    )
    source = write_star(tmp_path, TABLES | {schema.CUSTOMERS: customers})
    expected = [(2, 2, 1), (3, 3, 3), (4, 3, 3), (5, 3, 3), (6, 6, 2), (7, 6, 2)]
    assert_same_rows(
        QUERIES["customer_master_match"](spark, source).collect(), expected
    )


def test_order_history_adds_version_only_when_header_changes(spark, tmp_path):
    ids = dict.fromkeys(
        "order_id line_item_id customer_id sales_rep_id product_id".split(), 1
    )
    base_entry = {**ids, "order_date": "2024-01-01", "quantity": 1, "unit_price": 1}
    first, second, third = (datetime(2026, 12, day_number) for day_number in (1, 2, 3))
    updates = [
        (1, first, ""),
        (3, second, "Closed"),
        (2, second, "Lost"),
        (4, third, "Closed"),
    ]
    feed = [
        base_entry | update for update in rows("entry_id entered_at status", *updates)
    ]
    tables = TABLES | {schema.ORDERS: [{"status": "Pending"}], schema.ENTRIES: feed}
    history_df = QUERIES["order_history_build"](spark, write_star(tmp_path, tables))
    expected = [(1, "Pending", None, second, False), (2, "Closed", second, None, True)]
    assert_same_rows(
        [(row.version, *row[-4:]) for row in history_df.collect()], expected
    )
