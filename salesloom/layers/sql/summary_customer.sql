-- uses: sales_lines
select customer_id, customer_name,
       sum(net) as lifetime_revenue,
       count(distinct order_id) as total_orders,
       max(order_date) as last_order_date,
       lifetime_revenue::double / total_orders as avg_order_value
from sales_lines
group by all
