-- uses: report_dates
with last_orders as (
    select customer_id, max(order_date) as last_order_date from fact_sales_orders group by all
)
select customer_id, customer_name, last_order_date
from dim_customers
left join last_orders using (customer_id)
where (last_order_date >= (select half_year_ago from report_dates)) is not true
