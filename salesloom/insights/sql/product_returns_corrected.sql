-- uses: sales_lines_with_returns
select product_id,
       sum(quantity)::bigint as total_units_sold,
       sum(returned)::bigint as total_units_returned,
       100 * total_units_returned / nullif(total_units_sold, 0) as return_rate_pct,
       sum(refund) as total_return_value
from sales_lines_with_returns
group by all
