-- uses: ordered_lines
select customer_id, count(distinct order_id) as total_orders,
       sum(gross)::double / count(*) as avg_order_value
from ordered_lines
semi join dim_customers using (customer_id)
group by all
having total_orders > 6 and avg_order_value < 2200
