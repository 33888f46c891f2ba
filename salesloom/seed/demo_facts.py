"""Generate synthetic fact tables for a demo warehouse, each from previously stored tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    explode,
    last_day,
    lit,
    quarter,
    sequence,
    when,
    year,
)

from salesloom.functions.draws import (
    Seed,
    random_sort_key,
    uniform,
    weighted_choice,
    random_int,
)
from salesloom.operators.dealing import assign_round_robin
from salesloom.operators.ordering import with_row_numbers
from salesloom.seed.planning import (
    QUOTA_YEARS,
    assign_customers_round_robin,
    rep_quarters,
)
from salesloom.seed.samples import returns_category_sample, returns_line_sample
from salesloom.sources.schema import RETURNS
from salesloom.sources.scratch import materialized
from salesloom.sources.star import Star

# The remaining customers, reps and products have no sales, so the gap reports return results.
ACTIVE_CUSTOMER_SHARE = 0.9
ACTIVE_REP_SHARE = 0.9
ACTIVE_PRODUCT_SHARE = 0.975

ORDERS_PER_REGULAR_CUSTOMER = 25
SLOW_SHIPPING_SHARE = 0.1
SECOND_LINE_SHARE = 0.3
PROMOTED_PRODUCT_SHARE = 0.05
STATUS_WEIGHTS = {
    "Pending": 2,
    "In Transit": 1,
    "Partially Delivered": 1,
    "Invoiced": 2,
    "Closed": 6,
}
RETURN_REASONS = {"Broken in transit": 2, "Not as ordered": 1, "No longer needed": 1}


def orders(star: Star, count: int, regulars: int, seed: Seed) -> DataFrame:
    """Generate ``count`` orders for random customers, plus biweekly orders per regular customer."""
    key = col("order_id")
    base_orders = star.spark.range(1, count + 1).toDF("order_id")
    base_orders = base_orders.withColumn(
        "order_date", _random_date(star, key, (seed, "ordered"))
    )
    customer_ids = star.customers.select("customer_id")
    index = random_sort_key(key, (seed, "buyer"))
    ad_hoc_orders = assign_round_robin(
        base_orders, index, customer_ids, "customer_id", ACTIVE_CUSTOMER_SHARE
    )
    all_orders = ad_hoc_orders.unionByName(
        _generate_recurring_orders(star, regulars, count + 1)
    )
    index = random_sort_key(key, (seed, "seller"))
    return assign_round_robin(
        all_orders, index, star.reps, "sales_rep_id", ACTIVE_REP_SHARE
    ).withColumns(
        {
            "order_date_id": col("order_date"),
            "shipping_date": date_add("order_date", _shipping_days(key, seed)),
            "status": weighted_choice(key, (seed, "status"), STATUS_WEIGHTS),
        }
    )


def lines(star: Star, seed: Seed) -> DataFrame:
    """Generate one line per order at list price, plus an undiscounted second line for some orders.

    Products are assigned round-robin, so each active product appears about equally often.
    """
    has_second_line = uniform("order_id", (seed, "second line")) < SECOND_LINE_SHARE
    line_index = col("place")
    key = col("line_item_id")
    base_lines = star.orders.select(
        "order_id",
        explode(sequence(lit(0), has_second_line.cast("int"))).alias("place"),
    ).withColumn("line_item_id", 2 * col("order_id") - 1 + line_index)
    product_index = col("order_id") + line_index
    discount = random_int(key, (seed, "discount"), 0, 3) * 0.05
    return assign_round_robin(
        base_lines, product_index, star.products, "product_id", ACTIVE_PRODUCT_SHARE
    ).withColumns(
        {
            "quantity": random_int(key, (seed, "quantity"), 1, 10),
            "unit_price": col("list_price"),
            "discount": when(line_index == 0, discount).otherwise(0),
        }
    )


def quotas(star: Star, seed: Seed) -> DataFrame:
    """Generate a random quota for each rep and quarter in the ``QUOTA_YEARS`` range."""
    first_year, last_year = QUOTA_YEARS
    quarter_number = 4 * (year("period_start") - first_year) + quarter("period_start")
    key = (col("sales_rep_id") - 1) * 4 * (last_year - first_year + 1) + quarter_number
    return rep_quarters(star, first_year, last_year).withColumns(
        {
            "quota_id": key,
            "period_start_id": col("period_start"),
            "period_end_id": col("period_end"),
            "quota_amount": 1000 * random_int(key, (seed, "quota"), 80, 200),
        }
    )


def assignments(star: Star) -> DataFrame:
    """Generate an open-ended assignment to an active rep for each customer."""
    return assign_customers_round_robin(star, star.calendar.first_day, ACTIVE_REP_SHARE)


def promotions(star: Star, seed: Seed) -> DataFrame:
    """Generate promotions for a random sample of products, each from a random date to month end."""
    key = col("product_id")
    promoted = star.products.filter(
        uniform(key, (seed, "promoted")) < PROMOTED_PRODUCT_SHARE
    )
    start_date = _random_date(star, key, (seed, "campaign"))
    return with_row_numbers(promoted, "product_id", "promotion_id").withColumns(
        {
            "promotion_name": date_format(start_date, "MMMM yyyy 'offer'"),
            "discount_rate": random_int(key, (seed, "rate"), 2, 5) * 0.05,
            **dict.fromkeys(("start_date", "start_date_id"), start_date),
            **dict.fromkeys(("end_date", "end_date_id"), last_day(start_date)),
        }
    )


def returns(star: Star, seed: int) -> DataFrame:
    """Generate full returns for sampled lines, plus up to one single-unit return per category."""
    key = col("line_item_id")
    line_returns = returns_line_sample(star.spark, star, seed=seed).withColumns(
        {
            "return_date": date_add(
                "order_date", random_int(key, (seed, "sent back"), 5, 18)
            ),
            "reason": weighted_choice(key, (seed, "reason"), RETURN_REASONS),
        }
    )
    updated_star = star.with_stored({RETURNS.name: RETURNS.conform(line_returns)})
    category_returns = (
        returns_category_sample(star.spark, updated_star, seed=seed)
        .filter(~col("already_returned"))
        .withColumns({"quantity": lit(1), "reason": lit("Spot check")})
    )
    all_returns = materialized(
        updated_star.returns.unionByName(RETURNS.conform(category_returns))
    )
    returns_with_ids = with_row_numbers(all_returns, "line_item_id", "return_id")
    return returns_with_ids.withColumn("return_date_id", col("return_date"))


def _random_date(star: Star, key: Column, seed: Seed) -> Column:
    """Pick a random calendar date, reserving the last 31 days for shipping and returns."""
    max_offset_days = (star.calendar.last_day - star.calendar.first_day).days - 31
    return date_add(
        lit(star.calendar.first_day), random_int(key, seed, 0, max_offset_days)
    )


def _shipping_days(key: Column, seed: Seed) -> Column:
    is_slow = uniform(key, (seed, "slow")) < SLOW_SHIPPING_SHARE
    return random_int(key, (seed, "shipping"), 3, 14) + when(is_slow, 14).otherwise(0)


def _generate_recurring_orders(star: Star, regulars: int, first_id: int) -> DataFrame:
    period_index = (col("id") / regulars).cast("int")
    return star.spark.range(regulars * ORDERS_PER_REGULAR_CUSTOMER).select(
        (col("id") + first_id).alias("order_id"),
        date_add(lit(star.calendar.first_day), 14 * period_index).alias("order_date"),
        (col("id") % regulars + 1).alias("customer_id"),
    )
