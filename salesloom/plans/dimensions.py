"""Dimension joins. Inner joins drop rows with no match in a dimension or its parent.

Each table is joined to the input in sequence. Joining a dimension to its parent first would make
Spark's size estimate unreliable, which could cause it to broadcast the fact table instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from salesloom.sources.star import Star


def with_customer(rows: DataFrame, star: Star) -> DataFrame:
    """Add customer columns and the country, name and territory of the customer's region."""
    customers = star.customers.drop("created_at")
    return rows.join(customers, "customer_id").join(star.regions, "region_id")


def with_rep_region(rows: DataFrame, star: Star) -> DataFrame:
    """Add sales rep columns and the country, name and territory of the rep's region."""
    return rows.join(star.reps.drop("created_at"), "sales_rep_id").join(
        star.regions, "region_id"
    )


def with_rep_name(rows: DataFrame, star: Star) -> DataFrame:
    """Add ``employee_code`` and ``sales_rep_name`` without requiring a matching region."""
    rep_name = col("full_name").alias("sales_rep_name")
    return rows.join(
        star.reps.select("sales_rep_id", "employee_code", rep_name), "sales_rep_id"
    )


def with_product(rows: DataFrame, star: Star) -> DataFrame:
    """Add the columns of the product and its direct category."""
    products = star.products.drop("created_at")
    return rows.join(products, "product_id").join(star.categories, "category_id")


def product_lines(star: Star, strategy: str = "merge") -> DataFrame:
    """Join ``lines_as_stored`` to products without requiring a matching category.

    Reuse the result if a job has materialized it. Otherwise, use ``strategy`` as the join hint.
    """
    stored = star.stored.get(product_lines.__name__)
    if stored is not None:
        return stored
    products = star.products.select(
        "product_id", "sku", "product_name", "category_id", "unit_cost"
    )
    return star.lines_as_stored.join(products.hint(strategy), "product_id")


def with_order(rows: DataFrame, star: Star, strategy: str = "merge") -> DataFrame:
    """Add order, customer, customer region and sales rep columns.

    Orders are joined to their dimensions first, so the much larger input is shuffled only once.
    Both sides grow with sales volume, so neither is broadcast. Callers that need little more than
    the order keys can set ``strategy`` to ``shuffle_hash`` to avoid sorting the input.
    """
    orders = with_rep_name(with_customer(star.orders, star), star)
    return rows.join(orders.hint(strategy), "order_id")
