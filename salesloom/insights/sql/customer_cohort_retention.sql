-- uses: priced_lines, report_dates
with orders as (
    select *,
           date_trunc('month', min(order_date) over (partition by customer_id))::date
               as cohort_month,
           datediff('month', cohort_month, order_date) as months_since
    from fact_sales_orders
    semi join dim_customers using (customer_id)
),
cohorts as (
    select cohort_month, count(distinct customer_id) as cohort_size from orders group by all
),
grid as (
    select cohort_month, cohort_size,
           unnest(generate_series(0, datediff('month', cohort_month, newest)))::int as months_since
    from cohorts, report_dates
),
months as (
    select cohort_month, grid.months_since, cohort_size,
           count(distinct customer_id) as active_customers,
           100 * active_customers / cohort_size as retention_pct,
           coalesce(sum(net), 0) as revenue
    from grid
    left join orders using (cohort_month, months_since)
    left join priced_lines using (order_id)
    group by cohort_month, grid.months_since, cohort_size
)
select *,
       (sum(revenue) over (partition by cohort_month order by months_since))::double / cohort_size
           as value_per_customer
from months
