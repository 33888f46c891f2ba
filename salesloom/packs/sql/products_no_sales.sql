select product_id, product_name
from dim_products
anti join fact_order_line_items using (product_id)
