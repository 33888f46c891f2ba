-- uses: sales_lines
select product_id, sku, product_name, category_name,
       sum(quantity)::bigint as units_sold,
       sum(net) as revenue,
       sum(goods_cost) as cost,
       100 * (revenue - cost)::double / nullif(revenue, 0) as margin_pct
from sales_lines
group by all
