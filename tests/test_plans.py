"""Tests for the physical plan properties that let jobs scale on a cluster."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, to_date, when, xxhash64

from salesloom.catalog import GROUPS, QUERIES
from salesloom.operators.joins import join_summary
from salesloom.operators.periods import join_effective_periods
from tests.support.settings import LOW_SKEW_THRESHOLDS, changed_settings

READ_ONLY_QUERIES = [
    query.__name__
    for group, queries in GROUPS.items()
    if group not in ("warehouse", "publishing", "streams")
    for query in queries
]
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_no_forced_broadcast_cross_join_global_window_or_python_udf(
    spark, awkward, plan_of, name
):
    with changed_settings(spark, NO_BROADCAST):
        plan = plan_of(QUERIES[name](spark, awkward))
    assert not re.search("Broadcast|Cartesian|Python|InPandas|InArrow", plan)
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


def test_keyword_search_uses_predicate_pushdown_and_column_pruning(
    spark, small_sample, plan_of
):
    plan = plan_of(QUERIES["product_name_keywords"](spark, small_sample), "formatted")
    assert "StringContains(product_name,Max)" in plan
    assert "ReadSchema: struct<product_id:bigint,product_name:string>" in plan


@pytest.mark.parametrize("name", ["summary_customer", "summary_product"])
def test_summary_without_return_columns_does_not_scan_returns(
    spark, small_sample, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, small_sample), "formatted")
    assert "fact_returns" not in plan and plan.count("fact_order_line_items") == 1


def test_top_n_per_country_applies_group_limit_before_shuffle(
    spark, small_sample, plan_of
):
    plan = plan_of(QUERIES["top_three_customers_per_country"](spark, small_sample))
    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame in which a third of the rows share one key."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    df = spark.range(60_000, numPartitions=8)
    return df.select(
        key.alias("key"), xxhash64("id"), to_date(lit("2024")).alias("day")
    )


def test_join_summary_splits_skewed_partition(spark, skewed, plan_of):
    with changed_settings(spark, NO_BROADCAST | LOW_SKEW_THRESHOLDS):
        joined_df = join_summary(skewed, skewed.groupBy("key").count(), "key")
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in plan_of(joined_df)


def test_join_effective_periods_splits_skewed_partition(spark, skewed, plan_of):
    periods_df = spark.range(1000).selectExpr(
        "id as key",
        "id as value",
        "date '2020' as first_day",
        "date '2030' as last_day",
    )
    with changed_settings(spark, NO_BROADCAST | LOW_SKEW_THRESHOLDS):
        per_key_df = (
            join_effective_periods(skewed, periods_df, "key", "value")
            .groupBy("key")
            .max()
        )
        assert len(per_key_df.collect()) == 1000
        assert "skew=true" in plan_of(per_key_df)


def get_line_shuffle_keys(df: DataFrame) -> list[list[str]]:
    """Return the leading key of each shuffle before aggregation, per line item scan."""

    def walk(node, keys: list[str]) -> list[list[str]]:
        description = node.simpleString(100)
        children = node.children()
        if children.isEmpty():
            return [keys] if "line_items" in node.verboseStringWithOperatorId() else []
        if "Aggregate" in node.nodeName():
            keys = []
        keys = re.findall(r"^Exchange \w+\((\w+)#", description) + keys
        return [
            path
            for i in range(children.size())
            for path in walk(children.apply(i), keys)
        ]

    return walk(df._jdf.queryExecution().executedPlan().initialPlan(), [])


@pytest.mark.parametrize(
    ("name", "keys"),
    [
        ("summary_product_returns", ["line_item_id", "order_id"]),
        ("kpi_net_revenue", ["order_id"]),
        ("promotion_uplift", ["order_id"]),
        ("revenue_bridge", ["order_id"]),
        ("kpi_quota_attainment", []),
    ],
)
def test_lines_are_scanned_once_and_aggregated_early(spark, small_sample, name, keys):
    with changed_settings(spark, NO_BROADCAST):
        assert get_line_shuffle_keys(QUERIES[name](spark, small_sample)) == [keys]
