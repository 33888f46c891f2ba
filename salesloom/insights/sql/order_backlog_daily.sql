-- uses: priced_lines, report_dates
with orders as (
    select order_id, country, order_date, shipping_date, status, sum(gross) as gross
    from fact_sales_orders
    join dim_customers using (customer_id)
    join dim_regions using (region_id)
    left join priced_lines using (order_id)
    group by all
),
waiting as (
    from orders where shipping_date is not null or status in ('Pending', 'Partially Delivered')
),
days as (
    select country, date '2022-01-01' + n::int as snapshot_date
    from (select distinct country from orders), range(1826) offsets(n)
    where snapshot_date <= (select newest from report_dates)
)
select days.*,
       count(order_id) as waiting_orders,
       coalesce(sum(gross), 0) as waiting_value,
       count(*) filter (snapshot_date - order_date > 14) as overdue_orders
from days
left join waiting o
       on o.country = days.country
      and order_date <= snapshot_date
      and coalesce(shipping_date, date '9999-12-31') > snapshot_date
group by all
