-- uses: sales_lines, base_returns
select product_id,
       sum(quantity)::bigint as total_units_sold,
       sum(returned_quantity)::bigint as total_units_returned
from sales_lines
left join base_returns using (order_id, product_id)
group by all
