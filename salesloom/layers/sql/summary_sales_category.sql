-- uses: sales_lines
select category_name, country, month,
       sum(quantity)::bigint as units_sold,
       sum(net) as total_revenue,
       sum(goods_cost) as total_cost,
       total_revenue - total_cost as gross_margin
from sales_lines
group by all
