-- uses: sales_lines
select order_id, order_date, customer_id, customer_name, tier, country, region_name,
       sales_rep_id, sales_rep_name, product_id, sku, product_name, category_name,
       quantity, unit_price, discount,
       gross::decimal(21, 2) as total_price,
       net::decimal(28, 4) as net_price,
       goods_cost::decimal(21, 2) as total_cost
from sales_lines
