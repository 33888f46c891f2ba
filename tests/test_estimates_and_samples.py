"""Estimates stay within their error bounds, and samples are unbiased and reproducible."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import desc

from salesloom import Star
from salesloom.definitions import get_sql_definition
from salesloom.insights.estimates import (
    approx_active_customers,
    approx_order_value_quantiles,
)
from salesloom.seed.samples import returns_category_sample, returns_line_sample
from salesloom.sources.schema import LINES, ORDERS, PRODUCTS
from tests.support.compare import assert_same_rows, connect
from tests.support.tables import write_star


@pytest.fixture(params=["large_sample", "awkward", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_sql(folder: str, sql: str) -> list[tuple]:
    with connect(folder) as connection:
        return connection.sql(sql).fetchall()


def test_active_customer_estimates_are_within_five_percent(spark, folder):
    sql = """
        select distinct country, date_trunc('month', order_date)::date as month,
               count(*) over in_month,
               count(distinct customer_id) over in_month,
               count(distinct customer_id) over in_year
        from fact_sales_orders
        join dim_customers using (customer_id)
        join dim_regions using (region_id)
        window in_month as (partition by country, month),
               in_year as (partition by country order by month range interval 11 month preceding)
    """
    estimates = sorted(approx_active_customers(spark, folder).collect())
    for estimate, exact in zip(
        estimates, sorted(run_reference_sql(folder, sql)), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_quantiles_are_observed_values_within_rank_error(spark, folder):
    sql = f"""
        select country, year, count(*), list(value::varchar::double order by value)
        from (
            select country, year(order_date) as year, order_id, sum(net) as value
            from ({get_sql_definition("located_lines")}) where net is not null group by all
        )
        group by all
    """
    estimates = sorted(approx_order_value_quantiles(spark, folder).collect())
    for estimate, (*group, values) in zip(
        estimates, sorted(run_reference_sql(folder, sql)), strict=True
    ):
        assert list(estimate[:3]) == group
        assert estimate.p50 <= estimate.p90 <= estimate.p99
        for quantile, value in zip((0.5, 0.9, 0.99), estimate[3:]):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            rank_error = min(abs(rank - quantile * len(values)) for rank in ranks)
            assert rank_error <= 0.001 * len(values) + 1


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_line_sample_selects_one_eighth_of_each_month_and_product(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    sql = f"""
        select (line_item_id, order_id, order_date, quantity, round(net, 2)),
               ['all', strftime(order_date, '%Y-%m'), product_id::varchar]
        from ({get_sql_definition("ordered_lines")})
    """
    groups = dict(run_reference_sql(folder, sql))
    sampled_rows = [tuple(row) for row in returns_line_sample(spark, folder).collect()]
    assert len(sampled_rows) == len(set(sampled_rows))
    sampled_counts = Counter(group for line in sampled_rows for group in groups[line])
    for group, size in Counter(
        group for line in groups for group in groups[line]
    ).items():
        assert abs(sampled_counts[group] - size / 8) <= 2 * math.sqrt(size) + 3


@pytest.mark.parametrize("tables", ["small_sample", "awkward", "empty"])
def test_category_sample_generates_one_return_per_category(spark, request, tables):
    folder = request.getfixturevalue(tables)
    sql = f"""
        select category_id, line_item_id, return_id is not null as returned,
               if(returned, null, order_date + 7),
               if(returned, null, round(unit_price * (1 - discount), 2))
        from ({get_sql_definition("ordered_lines")})
        join dim_products using (product_id)
        left join fact_returns using (line_item_id)
    """
    candidates = set(run_reference_sql(folder, sql))
    sampled_rows = [
        tuple(row) for row in returns_category_sample(spark, folder).collect()
    ]
    assert set(sampled_rows) <= candidates
    assert sorted(row[0] for row in sampled_rows) == sorted(
        {row[0] for row in candidates}
    )


def test_category_sample_selects_lines_uniformly(spark, tmp_path):
    tables = {
        ORDERS: [{}],
        PRODUCTS: [{"product_id": n, "category_id": n} for n in range(2000)],
        LINES: [{"line_item_id": n, "product_id": n // 4} for n in range(8000)],
    }
    sampled_rows = returns_category_sample(
        spark, write_star(tmp_path, tables)
    ).collect()
    position_counts = Counter(row.line_item_id % 4 for row in sampled_rows)
    assert [position_counts[position] for position in range(4)] == pytest.approx(
        [500] * 4, abs=80
    )


@pytest.mark.parametrize("draw", [returns_line_sample, returns_category_sample])
def test_sample_depends_on_seed_not_partitioning(spark, small_sample, draw):
    star = Star(spark, small_sample)
    lines = star.lines.repartition(5).sortWithinPartitions(desc("quantity"))
    baseline = draw(spark, star, seed=3).collect()
    assert_same_rows(
        draw(spark, star.with_stored({LINES.name: lines}), seed=3).collect(), baseline
    )
    assert set(draw(spark, star, seed=4).collect()) != set(baseline)
