"""Revenue rollup over the category hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from salesloom.operators.hierarchy import roll_up
from salesloom.plans.revenue import product_revenue
from salesloom.sources.scratch import materialized
from salesloom.sources.star import Source, open_star


def category_tree_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each category's root, depth, own net revenue and subtree net revenue.

    Root and depth are null if the ancestor chain contains a missing parent or a cycle.
    """
    star = open_star(spark, source)
    product_sales = product_revenue(star).join(star.products, "product_id")
    revenue = product_sales.groupBy("category_id").agg(
        F.sum("net").alias("own_revenue")
    )
    categories = materialized(
        star.categories.join(revenue, "category_id", "left").withColumn(
            "own_revenue", zeroifnull("own_revenue")
        )
    )
    nodes = categories.select(
        col("category_id").alias("node"),
        col("parent_category_id").alias("parent"),
        lit(1).alias("subtree_categories"),
        col("own_revenue").alias("subtree_revenue"),
    )
    return (
        roll_up(nodes, ["subtree_categories", "subtree_revenue"])
        .withColumnsRenamed({"node": "category_id", "root": "root_category_id"})
        .join(categories, "category_id")
        .select(
            "category_id",
            "category_name",
            "root_category_id",
            "depth",
            "subtree_categories",
            "own_revenue",
            "subtree_revenue",
        )
    )
