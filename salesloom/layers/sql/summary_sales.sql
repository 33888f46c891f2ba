-- uses: sales_lines
select country, region_name, month,
       sum(net) as total_revenue,
       sum(goods_cost) as total_cost,
       count(distinct order_id) as order_count,
       sum(quantity)::bigint as units_sold,
       total_revenue - total_cost as gross_margin
from sales_lines
group by all
