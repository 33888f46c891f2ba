"""Tests for model accuracy on held-out data, data leakage and handling of minimal input."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from salesloom import Star
from salesloom.definitions import get_sql_definition
from salesloom.models.clusters import rfm_clusters
from salesloom.models.forecast import revenue_forecast
from salesloom.models.inactivity import customer_inactivity_model
from salesloom.models.return_risk import return_risk_model
from salesloom.sources.schema import CUSTOMERS, LINES, ORDERS, REGIONS, RETURNS
from tests.support.compare import assert_matches_sql, connect
from tests.support.settings import changed_settings
from tests.support.tables import write_star

MODELS = [rfm_clusters, return_risk_model, customer_inactivity_model, revenue_forecast]
REPORT_DATES_SQL = f"({get_sql_definition('report_dates')})"


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.mark.parametrize(
    ("model", "tables", "as_of"),
    [
        (return_risk_model, "sample", None),
        (return_risk_model, "large_sample", None),
        (return_risk_model, "sample", date(2023, 12, 1)),
        (return_risk_model, "large_sample", date(2023, 12, 1)),
        (customer_inactivity_model, "sample", None),
        (customer_inactivity_model, "large_sample", None),
        (customer_inactivity_model, "sample", date(2024, 7, 1)),
        (customer_inactivity_model, "large_sample", date(2024, 7, 1)),
        (customer_inactivity_model, "sample", date(2025, 7, 1)),
        (customer_inactivity_model, "large_sample", date(2025, 7, 1)),
    ],
)
def test_classifiers_meet_auc_and_calibration_thresholds(
    spark, request, model, tables, as_of
):
    min_auc, max_bias = (0.66, 0.03) if model is return_risk_model else (0.82, 0.1)
    scores = model(spark, request.getfixturevalue(tables), as_of=as_of).toPandas()
    labels = scores.iloc[:, 1]
    probabilities = scores.iloc[:, 2]
    assert probabilities.between(0, 1).all()
    assert area_under_roc(labels, probabilities) >= min_auc
    assert abs(probabilities.mean() - labels.mean()) <= max_bias


@pytest.mark.parametrize(
    ("model", "as_of"),
    [
        (return_risk_model, date(2023, 1, 15)),
        (customer_inactivity_model, date(2022, 12, 1)),
    ],
)
def test_classifiers_beat_chance_with_short_history(spark, sample, model, as_of):
    scores = model(spark, sample, as_of=as_of).toPandas()
    assert area_under_roc(scores.iloc[:, 1], scores.iloc[:, 2]) > 0.55


def collect_probabilities(scored_df) -> dict[int, float]:
    return {key: probability for key, _, probability in scored_df.collect()}


def test_return_risk_does_not_leak_returns_on_or_after_cutoff(spark, small_sample):
    star = Star(spark, small_sample)
    as_of = date(2026, 7, 1)
    pre_cutoff = star.with_stored(
        {RETURNS.name: star.returns.filter("return_date < '2025-07-01'")}
    )
    expected = collect_probabilities(return_risk_model(spark, pre_cutoff, as_of=as_of))
    assert collect_probabilities(
        return_risk_model(spark, star, as_of=as_of)
    ) == pytest.approx(expected)


def test_inactivity_does_not_leak_orders_on_or_after_cutoff(spark, small_sample):
    star = Star(spark, small_sample)
    as_of = date(2026, 7, 1)
    pre_cutoff = star.with_stored(
        {ORDERS.name: star.orders.filter("order_date < '2026-01-01'")}
    )
    expected = collect_probabilities(
        customer_inactivity_model(spark, pre_cutoff, as_of=as_of)
    )
    actual = collect_probabilities(customer_inactivity_model(spark, star, as_of=as_of))
    assert actual == pytest.approx(expected)


def test_return_risk_scores_every_recent_line(spark, awkward):
    sql = f"""
        select line_item_id, line_item_id in (select line_item_id from fact_returns) as was_returned
        from fact_order_line_items join fact_sales_orders using (order_id)
        where order_date >= (select year_ago from {REPORT_DATES_SQL})
    """
    scored_df = return_risk_model(spark, awkward).filter(
        "return_probability between 0 and 1"
    )
    assert_matches_sql(scored_df.drop("return_probability"), sql, awkward)


def test_inactivity_scores_every_customer_with_orders_before_cutoff(spark, awkward):
    sql = f"""
        select customer_id, max(order_date) < (select half_year_ago from {REPORT_DATES_SQL}) as became_inactive
        from fact_sales_orders semi join dim_customers using (customer_id)
        group by customer_id
        having min(order_date) < (select half_year_ago from {REPORT_DATES_SQL})
    """
    scored_df = customer_inactivity_model(spark, awkward)
    scored_df = scored_df.filter("inactivity_probability between 0 and 1")
    assert_matches_sql(scored_df.drop("inactivity_probability"), sql, awkward)


@pytest.mark.parametrize("tables", ["small_sample", "sample", "large_sample"])
def test_within_cluster_variance_is_low(spark, request, tables):
    customers = rfm_clusters(spark, request.getfixturevalue(tables)).toPandas()
    rfm = customers[["recency", "frequency", "monetary"]].astype(float)
    features = np.log(rfm.clip(lower=0) + [1, 0, 1])
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(customers["cluster"]).transform("mean")
    assert set(customers["cluster"]) == set(range(5))
    assert ((features - centroids) ** 2).sum().sum() <= 0.4 * (features**2).sum().sum()


def test_clusters_cover_every_customer_with_orders(spark, awkward):
    sql = f"""
        select customer_id,
               ((select newest from {REPORT_DATES_SQL}) - max(order_date))::int as recency,
               count(distinct order_id) as frequency,
               coalesce(sum(net), 0) as monetary
        from fact_sales_orders
        semi join dim_customers using (customer_id)
        left join ({get_sql_definition("priced_lines")}) using (order_id)
        group by customer_id
    """
    clustered_df = rfm_clusters(spark, awkward, clusters=3).filter(
        "cluster between 0 and 2"
    )
    assert_matches_sql(clustered_df.drop("cluster"), sql, awkward)


def test_forecast_beats_trailing_year_mean_baseline(spark, large_sample):
    forecast = revenue_forecast(spark, large_sample).toPandas()
    with connect(large_sample) as connection:
        monthly_means = connection.sql(f"""
            select country, sum(net)::double / 12 from ({get_sql_definition("located_lines")})
            where datediff('month', order_date, date '{forecast["month"].min()}') between 1 and 12
            group by all
        """).fetchall()
    actual = forecast["actual_revenue"].astype(float)
    baseline_error = (actual - forecast["country"].map(dict(monthly_means))).abs().sum()
    assert (actual - forecast["forecast_revenue"]).abs().sum() < 0.5 * baseline_error


def test_forecast_covers_all_holdout_months_for_countries_with_history(spark, awkward):
    sql = f"""
        with lines as (
            select country, net, datediff('month', order_date, (select newest from {REPORT_DATES_SQL})) as age
            from ({get_sql_definition("located_lines")}) where order_date >= '2022-01-01'
        ),
        grid as (select distinct country, unnest(range(1, 7)) as age from lines where lines.age > 6)
        select country,
               date_trunc('month', (select newest from {REPORT_DATES_SQL}) - to_months(age))::date as month,
               coalesce(sum(net), 0) as actual_revenue
        from grid left join lines using (country, age)
        group by country, age
    """
    forecast_df = revenue_forecast(spark, awkward).filter(
        F.abs("forecast_revenue") < float("inf")
    )
    assert_matches_sql(forecast_df.drop("forecast_revenue"), sql, awkward)


def test_forecast_extrapolates_trend_without_leaking_holdout_months(spark, tmp_path):
    months = [date(2022 + n // 12, n % 12 + 1, 15) for n in range(39)]
    prices = [100 + 10 * n for n in range(36)] + [5, 9000, 1]
    tables = {
        REGIONS: [{}],
        CUSTOMERS: [{}],
        ORDERS: [{"order_id": n, "order_date": day} for n, day in enumerate(months)],
        LINES: [
            {"line_item_id": n, "order_id": n, "unit_price": price, "discount": 0}
            for n, price in enumerate(prices)
        ],
    }
    rows = (
        revenue_forecast(spark, write_star(tmp_path, tables), months=2)
        .sort("month")
        .collect()
    )
    assert [row.actual_revenue for row in rows] == [5, 9000]
    assert [row.forecast_revenue for row in rows] == pytest.approx([460, 470])


@pytest.mark.parametrize("history", [5, 23, 24])
def test_forecast_extrapolates_linear_trend_for_any_history_length(
    spark, tmp_path, history
):
    months = [date(2022 + n // 12, n % 12 + 1, 15) for n in range(history + 7)]
    tables = {
        REGIONS: [{}],
        CUSTOMERS: [{}],
        ORDERS: [{"order_id": n, "order_date": day} for n, day in enumerate(months)],
        LINES: [
            {
                "line_item_id": n,
                "order_id": n,
                "unit_price": 100 + 10 * n,
                "discount": 0,
            }
            for n in range(len(months))
        ],
    }
    rows = revenue_forecast(spark, write_star(tmp_path, tables)).collect()
    actual = [float(row.actual_revenue) for row in rows]
    assert len(rows) == 6 and [row.forecast_revenue for row in rows] == pytest.approx(
        actual
    )


def test_forecast_keeps_all_months_across_midnight_dst_transition(spark, tmp_path):
    orders = [{"order_date": "2023-10-05"}, {"order_id": 2, "order_date": "2025-06-01"}]
    source = write_star(
        tmp_path, {REGIONS: [{}], CUSTOMERS: [{}], ORDERS: orders, LINES: [{}]}
    )
    # In this time zone, DST skipped midnight on 2023-10-01, so the day began at 01:00.
    with changed_settings(spark, {"spark.sql.session.timeZone": "America/Asuncion"}):
        assert revenue_forecast(spark, source).count() == 6


@pytest.mark.parametrize("model", MODELS)
def test_models_return_no_rows_for_empty_input(spark, empty, model):
    assert model(spark, empty).collect() == []


@pytest.mark.parametrize("model", MODELS)
def test_models_handle_single_customer(spark, tmp_path, model):
    tables = {
        REGIONS: [{}],
        CUSTOMERS: [{}],
        ORDERS: [
            {"order_id": year, "order_date": f"{year}-05-05"} for year in (2022, 2025)
        ],
        LINES: [{"line_item_id": year, "order_id": year} for year in (2022, 2025)],
    }
    rows = model(spark, write_star(tmp_path, tables)).collect()
    assert rows and all(np.isfinite(row[-1]) for row in rows)
