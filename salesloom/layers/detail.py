"""Detail tier: unaggregated facts joined to their dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from salesloom.functions.money import cost_amount
from salesloom.operators.joins import bloom_might_contain
from salesloom.plans.dimensions import with_order, with_product
from salesloom.sources.star import Source, open_star


def base_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales lines with their order, customer, region, rep, product, category and amounts."""
    star = open_star(spark, source)

    def with_dimensions(lines: DataFrame) -> DataFrame:
        # Join orders last so their string columns are shuffled once per order, not once per line.
        return with_order(with_product(lines.hint("merge"), star), star)

    return star.lines_through(with_dimensions).select(
        "order_id",
        "order_date",
        "customer_id",
        "customer_name",
        "tier",
        "country",
        "region_name",
        "sales_rep_id",
        "sales_rep_name",
        "product_id",
        "sku",
        "product_name",
        "category_name",
        "quantity",
        "unit_price",
        "discount",
        "total_price",
        "net_price",
        cost_amount().alias("total_cost"),
    )


def base_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Join returns to their order lines for order, product and quantity, dropping orphans."""
    star = open_star(spark, source)
    candidates = star.lines.filter(bloom_might_contain(star.returns, "line_item_id"))
    lines = candidates.withColumnRenamed("quantity", "sold_quantity")
    return star.returns.join(lines, "line_item_id").select(
        "return_id",
        "return_date",
        "line_item_id",
        "product_id",
        "order_id",
        "sold_quantity",
        col("quantity").alias("returned_quantity"),
        "return_amount",
        "reason",
    )
