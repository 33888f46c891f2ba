-- uses: ordered_lines
select sales_rep_id, full_name, sum(net) as total_revenue
from ordered_lines
join dim_sales_reps using (sales_rep_id)
group by all
order by total_revenue desc nulls last, sales_rep_id
limit 5
