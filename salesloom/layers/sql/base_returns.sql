select return_id, return_date, line_item_id, product_id, order_id,
       sold.quantity as sold_quantity, back.quantity as returned_quantity, return_amount, reason
from fact_returns as back
join fact_order_line_items as sold using (line_item_id)
