-- uses: priced_lines
select product_name, sum(net) as total_revenue
from priced_lines
join dim_products using (product_id)
group by all
order by total_revenue desc nulls last, product_name
limit 10
