-- uses: priced_lines
with newest_open as (
    from fact_sales_orders
    where status in ('Pending', 'Partially Delivered') and month(order_date) between 7 and 9
    qualify rank() over (order by year(order_date) desc) = 1
)
select order_id, customer_name, order_date, status, sum(gross) as total_order_value
from newest_open
join priced_lines using (order_id)
join dim_customers using (customer_id)
group by all
