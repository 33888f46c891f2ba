-- Each line of a known product once per return on it, or once if it has none.
select product_name, category_id, unit_cost, unit_price,
       sold.quantity as units_sold,
       coalesce(back.quantity, 0) as units_returned
from fact_order_line_items as sold
join dim_products using (product_id)
left join fact_returns as back using (line_item_id)
