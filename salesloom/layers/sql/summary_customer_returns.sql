-- uses: sales_lines, base_returns
select customer_id,
       sum(quantity)::bigint as total_units_sold,
       sum(returned_quantity)::bigint as total_units_returned,
       100 * total_units_returned / nullif(total_units_sold, 0) as return_rate_pct
from sales_lines
left join base_returns using (order_id)
group by all
