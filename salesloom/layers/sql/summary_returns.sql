-- uses: sales_lines, base_returns
select category_name, country, reason,
       date_trunc('month', return_date)::date as month,
       count(*) as return_count,
       sum(returned_quantity)::bigint as total_units_returned,
       coalesce(sum(return_amount), 0) as total_return_value
from base_returns
join sales_lines using (order_id, product_id)
group by all
