-- uses: ordered_lines
select region_id, month(order_date)::int as month,
       sum(net)::double / count(distinct order_id) as avg_order_value
from ordered_lines
join dim_customers using (customer_id)
where in_calendar
group by all
