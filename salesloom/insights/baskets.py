"""Market basket analysis of products that are ordered together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from salesloom.functions.ratios import ratio
from salesloom.operators.partitions import count_row_occurrences, compute_task_count
from salesloom.operators.top import top_per_group
from salesloom.sources.scratch import materialized
from salesloom.sources.star import Source, open_star

_PAIR_COLUMNS = ["product_a", "product_b"]


def products_bought_together(
    spark: SparkSession, source: Source, *, min_orders: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders, with confidence and lift.

    Each product counts once per order, and all orders are included regardless of size.
    """
    if min_orders < 1:
        raise ValueError(f"min_orders must be at least 1, not {min_orders}")
    star = open_star(spark, source)
    items = materialized(
        count_row_occurrences(star.lines.select("order_id", "product_id"))
        .drop("count")
        .join(star.orders.select("order_id"), "order_id")
        .join(star.products.select("product_id"), "product_id")
    )
    order_sizes = materialized(items.groupBy("order_id").agg(count("*").alias("size")))
    product_order_counts = materialized(items.groupBy("product_id").count())
    pair_orders = col("pair_orders")
    return (
        _count_frequent_pairs(items, order_sizes, min_orders)
        .join(product_order_counts.toDF("product_a", "orders_a"), "product_a")
        .join(product_order_counts.toDF("product_b", "orders_b"), "product_b")
        .select(
            *_PAIR_COLUMNS,
            pair_orders,
            "orders_a",
            "orders_b",
            ratio(pair_orders, "orders_a").alias("confidence_a_to_b"),
            ratio(pair_orders, "orders_b").alias("confidence_b_to_a"),
            ratio(
                ratio(pair_orders, "orders_a") * order_sizes.count(), "orders_b"
            ).alias("lift"),
        )
    )


def _count_frequent_pairs(
    items: DataFrame, order_sizes: DataFrame, min_orders: int
) -> DataFrame:
    """Count frequent pairs exactly, avoiding a self-join explosion on very large orders.

    Each product's ``min_orders // 2`` largest orders are deferred. This lowers a pair's count by at
    most that number, so every frequent pair is still a candidate in the remaining rows. Only the
    candidates are then joined to the deferred rows.
    """
    spark = items.sparkSession
    max_deferred = min_orders // 2
    sized_items = items.repartition(
        compute_task_count(spark, items.count()), "order_id"
    ).join(order_sizes, "order_id")
    ranked = top_per_group(
        sized_items, "product_id", [desc("size"), "order_id"], max_deferred, "rank"
    )
    deferred_items = materialized(ranked.select("order_id", "product_id"))

    def rename_product_id(df: DataFrame, new_name: str) -> DataFrame:
        return df.withColumnRenamed("product_id", new_name)

    remaining_items = materialized(
        items.join(deferred_items, deferred_items.columns, "left_anti")
    )
    # Size partitions for both the items and the pairs they generate, which may far outnumber them.
    row_count = (
        remaining_items.groupBy("order_id")
        .count()
        .selectExpr("sum(count * (count + 1) div 2)")
        .first()[0]
    )
    baskets = remaining_items.repartition(
        compute_task_count(spark, row_count or 0), "order_id"
    ).hint("merge")
    candidates = materialized(
        rename_product_id(baskets, "product_a")
        .join(rename_product_id(baskets, "product_b"), "order_id")
        .filter("product_a < product_b")
        .groupBy(*_PAIR_COLUMNS)
        .count()
        .filter(col("count") >= min_orders - max_deferred)
    )
    matches_a, matches_b = (
        candidates.join(
            rename_product_id(deferred_items, product_column), product_column
        )
        .join(
            rename_product_id(items, other_column),
            ["order_id", other_column],
            "left_semi",
        )
        .select(*_PAIR_COLUMNS, "order_id")
        for product_column, other_column in (_PAIR_COLUMNS, _PAIR_COLUMNS[::-1])
    )
    return (
        candidates.union(
            matches_a.union(matches_b).distinct().select(*_PAIR_COLUMNS, lit(1))
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("count").alias("pair_orders"))
        .filter(col("pair_orders") >= min_orders)
    )
