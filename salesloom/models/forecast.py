"""A seasonal forecast of monthly revenue per country."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    map_from_entries,
    month,
    regr_avgx,
    regr_r2,
    regr_slope,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from salesloom.functions.dates import date_literal, month_index, month_start
from salesloom.plans.dimensions import with_customer
from salesloom.plans.revenue import orders_with_lines, aggregate_orders
from salesloom.sources.star import Source, Star, open_star


def revenue_forecast(
    spark: SparkSession, source: Source, *, months: int = 6
) -> DataFrame:
    """Backtest on the latest complete months and return forecast and actual revenue.

    The forecast is a per-country linear trend times a month-of-year seasonal index, both fitted on
    earlier months. The indices are pooled across countries so that noise in a small country is not
    mistaken for seasonality. Trend and seasonality are fitted alternately for two iterations.
    Slopes are shrunk towards zero according to their signal-to-noise ratio.
    """
    star = open_star(spark, source)
    current_month = month_start(date_literal(star.latest_order_date))
    first_test_month = add_months(current_month, -months)
    is_train = col("month") < first_test_month
    series = _monthly_revenue(star, first_test_month, add_months(current_month, -1))
    return (
        series.withColumn("past", when(is_train, col("actual_revenue").cast("double")))
        .withColumn("trend", _shrunk_linear_trend(col("past")))
        .withColumn("season", _seasonal_index(is_train))
        .withColumn("trend", _shrunk_linear_trend(try_divide("past", "season")))
        .withColumn("forecast_revenue", col("trend") * _seasonal_index(is_train))
        .filter(~is_train)
        .select("country", "month", "actual_revenue", "forecast_revenue")
    )


def _monthly_revenue(
    star: Star, first_test_month: Column, last_month: Column
) -> DataFrame:
    """Return monthly revenue since each country's first sale, filling missing months with 0.

    Countries with no sales before the test period are excluded.
    """
    orders = orders_with_lines(star).filter(
        col("order_date") >= star.calendar.first_day
    )
    orders_with_country = with_customer(orders, star)
    # Collected after the monthly aggregation, so the map has one entry per month.
    by_month = map_from_entries(collect_list(struct("month", "net")))
    month_offsets = sequence(
        lit(0), month_index(last_month) - month_index("first_month")
    )
    return (
        aggregate_orders(
            orders_with_country, "country", month_start("order_date").alias("month")
        )
        .groupBy("country")
        .agg(F.min("month").alias("first_month"), by_month.alias("by_month"))
        .filter(col("first_month") < first_test_month)
        .withColumn("age", explode(month_offsets))
        .withColumn("month", add_months("first_month", "age"))
        .withColumn("actual_revenue", zeroifnull(try_element_at("by_month", "month")))
        .select("country", "month", "actual_revenue")
    )


def _shrunk_linear_trend(revenue: Column) -> Column:
    """Fit a least-squares line, shrinking the slope by ``t^2 / (1 + t^2)`` for its t-statistic."""
    by_country = Window.partitionBy("country")
    time = month_index("month")
    r2 = regr_r2(revenue, time).over(by_country)
    signal = r2 * (count(revenue).over(by_country) - 2)
    slope = regr_slope(revenue, time).over(by_country) * try_divide(
        signal, signal + (1 - r2)
    )
    centred_time = time - regr_avgx(revenue, time).over(by_country)
    return greatest(
        avg(revenue).over(by_country) + zeroifnull(slope) * centred_time, lit(0)
    )


def _seasonal_index(is_train: Column) -> Column:
    by_month_of_year = Window.partitionBy(month("month"))
    expected = F.sum(when(is_train, col("trend"))).over(by_month_of_year)
    return coalesce(try_divide(F.sum("past").over(by_month_of_year), expected), lit(1))
