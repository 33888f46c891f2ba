"""Verify that every query with a SQL definition returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from itertools import cycle, islice
from statistics import mode

import pytest

from salesloom.catalog import QUERIES
from salesloom.definitions import get_sql_definition, has_sql_definition
from salesloom.sources.schema import ASSIGNMENTS, LINES, ORDERS, PROMOTIONS, QUOTAS
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_matches_sql
from tests.support.tables import write_star


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def run_comparison(data_dir: str, query_name: str) -> None:
        assert_matches_sql(
            QUERIES[query_name](spark, data_dir),
            get_sql_definition(query_name),
            data_dir,
        )

    cases = (
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    )
    pool = ThreadPoolExecutor(4)
    yield {
        (dataset, name): pool.submit(
            run_comparison, request.getfixturevalue(dataset), name
        )
        for dataset, name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql_definition(name)])
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_its_sql(comparisons, tables, name):
    comparisons[tables, name].result()


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Write skewed data with hundreds of periods per most frequent rep, customer and product."""
    tables = generate_edge_case_tables(seed=3)
    for table, join_key, fact_table in (
        (QUOTAS, "sales_rep_id", ORDERS),
        (ASSIGNMENTS, "customer_id", ORDERS),
        (PROMOTIONS, "product_id", LINES),
    ):
        hot_key = mode(row[join_key] for row in tables[fact_table])
        template_rows = islice(cycle(tables[table]), 300)
        tables[table] += [
            {**row, table.key: 10**7 + i, join_key: hot_key}
            for i, row in enumerate(template_rows)
        ]
    return write_star(tmp_path_factory.mktemp("crowded"), tables)


@pytest.mark.parametrize(
    "name",
    [
        "kpi_quota_attainment",
        "quota_attainment_corrected",
        "promotion_uplift",
        "dq_business_rules",
        "assignment_timeline_build",
    ],
)
def test_query_matches_its_sql_with_skewed_join_keys(spark, crowded, name):
    assert_matches_sql(QUERIES[name](spark, crowded), get_sql_definition(name), crowded)
