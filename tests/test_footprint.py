"""Tests for output compression, shuffle volume and per-task memory footprint."""

import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from salesloom import Star, TableStore
from salesloom.catalog import QUERIES
from salesloom.insights import baskets
from salesloom.layers.totals import product_totals
from salesloom.models import return_risk
from salesloom.operators import joins, partitions
from salesloom.sources.schema import LINES, ORDERS, PRODUCTS, RETURNS
from salesloom.sources.scratch import materialized
from tests.support.compare import assert_same_rows
from tests.support.settings import changed_settings
from tests.support.tables import write_star


@pytest.fixture
def star(spark, awkward) -> Iterator[Star]:
    """Yield the star schema with automatic broadcast joins disabled."""
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield Star(spark, awkward)


def get_plan_stages(df: DataFrame) -> list[tuple[list[str], str]]:
    """Return the operator names and shuffle output schema of each physical plan stage."""
    stages = [([], "")]

    def walk(node, operators: list[str]) -> None:
        if node.nodeName() == "Exchange":
            stages.append((operators := [], node.schema().catalogString()))
        operators.append(node.nodeName().strip())
        for i in range(node.children().size()):
            walk(node.children().apply(i), operators)

    plan = df._jdf.queryExecution().executedPlan()
    walk(
        plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan,
        stages[0][0],
    )
    return stages


def get_shuffle_schemas_with(df: DataFrame, column: str) -> str:
    """Return the space-separated schemas of all shuffles that include ``column``."""
    schemas = [schema for _, schema in get_plan_stages(df) if f"{column}:" in schema]
    assert schemas
    return " ".join(schemas)


@pytest.mark.parametrize(("chosen", "expected"), [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_tables_are_compressed_with_zstandard_by_default(
    spark, tmp_path, chosen, expected
):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    store = TableStore(session, tmp_path)
    assert store.publish("ids", session.range(100, numPartitions=1)).count() == 100
    (file,) = Path(store.location("ids")).glob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == expected


def test_returns_join_does_not_shuffle_published_amounts(spark, star):
    published = star.with_stored(
        {"base_sales": materialized(QUERIES["base_sales"](spark, star))}
    )
    totals_df = product_totals(published)
    assert "decimal" not in get_shuffle_schemas_with(totals_df, "order_id")
    assert_same_rows(totals_df.collect(), product_totals(star).collect())


def record_materialized(monkeypatch, module) -> list[DataFrame]:
    """Spy on ``module.materialized`` and return a list that collects its input DataFrames."""
    recorded = []

    def record(df: DataFrame) -> DataFrame:
        recorded.append(df)
        return materialized(df)

    monkeypatch.setattr(module, "materialized", record)
    return recorded


def test_count_row_occurrences_scales_partitions_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 10)
    df = spark.range(300, numPartitions=4).selectExpr("if(id % 3 = 0, null, id) as key")
    counts_df = partitions.count_row_occurrences(df)
    assert dict(counts_df.collect()) == {None: 100} | {
        key: 1 for key in range(300) if key % 3
    }
    assert counts_df.rdd.getNumPartitions() == 30


def test_basket_pairing_scales_partitions_with_pair_count(spark, tmp_path, monkeypatch):
    tables = {
        ORDERS: [{"order_id": n} for n in range(6)],
        PRODUCTS: [{"product_id": n} for n in range(10)],
        LINES: [
            {"line_item_id": n, "order_id": n // 10, "product_id": n % 10}
            for n in range(60)
        ],
    }
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 11)
    intermediate_dfs = record_materialized(monkeypatch, baskets)
    pairs_df = baskets.products_bought_together(spark, write_star(tmp_path, tables))
    assert [pair.pair_orders for pair in pairs_df.collect()] == [6] * 45
    # One order is handled separately. Each of the other five has 10 items and 45 pairs.
    plan = intermediate_dfs[-1]._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(order_id#\d+L, 25\)", plan)


def test_base_sales_line_shuffles_exclude_amount_and_name_columns(spark, star):
    shuffle_schemas = get_shuffle_schemas_with(
        QUERIES["base_sales"](spark, star), "quantity"
    )
    assert not re.search(
        "customer_name|sales_rep_name|total_price|net_price", shuffle_schemas
    )


def test_lines_to_orders_join_stage_buffers_rows_only_once(spark, star):
    stages = get_plan_stages(QUERIES["summary_product_returns"](spark, star))
    assert max(operators.count("HashAggregate") for operators, _ in stages) == 2
    (join_stage,) = (
        operators for operators, _ in stages if "ShuffledHashJoin" in operators
    )
    assert join_stage.count("HashAggregate") == 1 and "Sort" not in join_stage


def test_return_history_lookup_uses_two_column_pruned_shuffles(
    spark, awkward, monkeypatch
):
    intermediate_dfs = record_materialized(monkeypatch, return_risk)
    return_risk.return_risk_model(spark, awkward)
    assert not {"order_id", "came_back", "weight", "fold"} & set(
        intermediate_dfs[-1].columns
    )
    schemas = get_shuffle_schemas_with(intermediate_dfs[-1], "order_date")
    assert schemas.count("struct<") == 2 and not re.search(
        "order_id|came_back|weight", schemas
    )


def test_unique_key_check_repartitions_before_aggregating(spark, star):
    stages = get_plan_stages(QUERIES["dq_unique_keys"](spark, star))
    scan_stages = [operators for operators, _ in stages if "Scan parquet" in operators]
    assert scan_stages and not any(
        "HashAggregate" in operators for operators in scan_stages
    )


def test_product_totals_compute_net_amounts_after_joins(star):
    assert "net_price" not in get_shuffle_schemas_with(product_totals(star), "quantity")


def record_published(monkeypatch) -> dict[str, DataFrame]:
    """Spy on ``TableStore.publish`` and return a dict that collects its inputs by table name."""
    recorded = {}
    original_publish = TableStore.publish

    def record(store: TableStore, name: str, df: DataFrame) -> DataFrame:
        recorded[name] = df
        return original_publish(store, name, df)

    monkeypatch.setattr(TableStore, "publish", record)
    return recorded


@pytest.mark.parametrize(("max_words", "most"), [(1 << 22, 60_000), (3, 400_000)])
def test_bloom_filter_has_no_false_negatives_even_if_saturated(
    spark, monkeypatch, max_words, most
):
    monkeypatch.setattr(joins, "MAX_WORDS", max_words)
    df = spark.range(-200_000, 200_000).selectExpr("int(nullif(id, 1)) as key")
    lookup_df = spark.range(-200_000, 200_000, 10).selectExpr("id as key", "1 as found")
    might_match = joins.bloom_might_contain(lookup_df, "key")
    assert df.filter(might_match).count() <= most
    joined_df = joins.left_join_where(df, lookup_df, "key", might_match)
    assert dict(joined_df.groupBy("found").count().collect()) == {
        1: 40_000,
        None: 360_000,
    }


def get_shuffle_row_counts(node) -> list[int]:
    """Return the number of rows written by each shuffle. The plan must already have run."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return get_shuffle_row_counts(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return get_shuffle_row_counts(node.plan())
    children = node.children()
    counts = [
        count
        for i in range(children.size())
        for count in get_shuffle_row_counts(children.apply(i))
    ]
    if node.nodeName() == "Exchange":
        counts.append(node.metrics().apply("shuffleRecordsWritten").value())
    return counts


def test_returns_join_filters_unmatched_lines_before_shuffle(spark, tmp_path):
    tables = {
        LINES: [{"line_item_id": n} for n in range(2000)],
        RETURNS: [{"return_id": n, "line_item_id": n * 20} for n in range(100)],
    }
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        returns_df = QUERIES["base_returns"](spark, write_star(tmp_path, tables))
        assert sorted(row.return_id for row in returns_df.collect()) == list(range(100))
    assert (
        max(get_shuffle_row_counts(returns_df._jdf.queryExecution().executedPlan()))
        < 300
    )


def test_returns_summary_reuses_published_returns(spark, awkward, monkeypatch):
    published_dfs = record_published(monkeypatch)
    QUERIES["reporting_layers_refresh"](spark, awkward)
    assert awkward not in " ".join(published_dfs["summary_returns"].inputFiles())
