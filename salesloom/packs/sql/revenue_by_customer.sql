-- uses: ordered_lines
select customer_id, customer_name, sum(net) as total_revenue
from ordered_lines
join dim_customers using (customer_id)
group by all
