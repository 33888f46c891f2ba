"""Generate synthetic dimension tables for a demo warehouse.

IDs start at 1. The lowest IDs are used for high-margin products and key accounts.
"""

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, format_string, lit, when

from salesloom.functions.draws import Seed, random_sort_key, weighted_choice, random_int
from salesloom.operators.dealing import assign_round_robin
from salesloom.sources.star import Star

HOME_COUNTRY = "Germany"
COUNTRIES = (HOME_COUNTRY, "Belgium", "Denmark", "Italy", "Poland")
TERRITORIES = ("Coast", "Lowlands", "Uplands", "Capital")
# Maps each category to its parent.
CATEGORY_PARENTS = {
    "Workshop": None,
    "Warehouse": None,
    "Fastening": "Workshop",
    "Cutting": "Workshop",
    "Shelving": "Warehouse",
    "Lifting": "Warehouse",
    "Saws": "Cutting",
    "Shears": "Cutting",
    "Hoists": "Lifting",
}
EDITIONS = {"Basic": 9, "Pro": 1, "Plus": 1, "Max": 1}

HIGH_MARGIN_SHARE = 0.2
KEY_ACCOUNT_SHARE = 0.05
FIRST_HIRE = date(2019, 1, 1)


def regions(star: Star) -> DataFrame:
    """Generate one region per combination of country and territory."""
    rows = [
        (region_id, country, f"{country} {territory}", territory)
        for region_id, (country, territory) in enumerate(
            product(COUNTRIES, TERRITORIES), start=1
        )
    ]
    return star.spark.createDataFrame(
        rows, ["region_id", "country", "region_name", "territory"]
    )


def categories(star: Star) -> DataFrame:
    """Generate a three-level category hierarchy."""
    ids = {
        name: category_id for category_id, name in enumerate(CATEGORY_PARENTS, start=1)
    }
    rows = [
        (ids[name], name, ids.get(parent)) for name, parent in CATEGORY_PARENTS.items()
    ]
    return star.spark.createDataFrame(
        rows, ["category_id", "category_name", "parent_category_id"]
    )


def products(star: Star, count: int, seed: Seed) -> DataFrame:
    """Generate products distributed evenly across categories.

    The lowest IDs are low-cost, high-margin products; the rest are high-cost and low-margin.
    """
    key = col("product_id")
    is_low_cost = key <= count * HIGH_MARGIN_SHARE

    def sample_int(
        salt: str, low_cost: tuple[int, int], high_cost: tuple[int, int]
    ) -> Column:
        if_low_cost, if_high_cost = (
            random_int(key, (seed, salt), *bounds) for bounds in (low_cost, high_cost)
        )
        return when(is_low_cost, if_low_cost).otherwise(if_high_cost)

    cost = sample_int("cost", low_cost=(10, 60), high_cost=(100, 500))
    edition = weighted_choice(key, (seed, "edition"), EDITIONS)
    df = _generate_ids(star, count, "product_id").select(
        key,
        format_string("ART-%07d", key).alias("sku"),
        format_string("Article %d %s", key, edition).alias("product_name"),
        cost.alias("unit_cost"),
        (
            cost * sample_int("markup", low_cost=(350, 500), high_cost=(105, 115)) / 100
        ).alias("list_price"),
    )
    return assign_round_robin(df, key - 1, star.categories, "category_id")


def reps(star: Star, count: int, seed: Seed) -> DataFrame:
    """Generate sales reps with random regions and hire dates spanning three years."""
    key = col("sales_rep_id")
    hire_offset_days = random_int(key, (seed, "hired"), 0, 3 * 365)
    df = _generate_ids(star, count, "sales_rep_id").select(
        key,
        format_string("E-%07d", key).alias("employee_code"),
        format_string("Seller %d", key).alias("full_name"),
        date_add(lit(FIRST_HIRE), hire_offset_days).alias("hire_date"),
    )
    return assign_round_robin(
        df, random_sort_key(key, (seed, "office")), star.regions, "region_id"
    )


def customers(star: Star, count: int, seed: Seed) -> DataFrame:
    """Generate customers with random tiers, credit limits and regions.

    The lowest IDs are key accounts: Gold tier, with higher credit limits, in the home country.
    """
    key = col("customer_id")
    is_key_account = key <= count * KEY_ACCOUNT_SHARE
    credit_thousands = random_int(key, (seed, "credit"), 10, 100)
    tier = weighted_choice(key, (seed, "tier"), {"Gold": 1, "Silver": 1, "Bronze": 1})
    df = _generate_ids(star, count, "customer_id").select(
        key,
        format_string("K-%07d", key).alias("customer_code"),
        format_string("Account %d", key).alias("customer_name"),
        (1000 * (credit_thousands + when(is_key_account, 50).otherwise(0))).alias(
            "credit_limit"
        ),
        when(is_key_account, "Gold").otherwise(tier).alias("tier"),
    )
    region_index = random_sort_key(key, (seed, "address"))
    home_regions = star.regions.filter(col("country") == HOME_COUNTRY)
    key_accounts = assign_round_robin(
        df.filter(is_key_account), region_index, home_regions, "region_id"
    )
    return key_accounts.unionByName(
        assign_round_robin(
            df.filter(~is_key_account), region_index, star.regions, "region_id"
        )
    )


def _generate_ids(star: Star, count: int, id_col: str) -> DataFrame:
    return star.spark.range(1, count + 1).toDF(id_col)
