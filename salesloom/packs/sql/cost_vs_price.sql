-- uses: priced_lines
select line_item_id, order_id, product_id, product_name, quantity, unit_cost, unit_price, discount,
       net::decimal(28, 4) as net_price,
       (quantity::decimal(21, 0) * unit_cost)::decimal(21, 2) as total_cost,
       (net - total_cost)::decimal(29, 4) as realized_margin_value,
       realized_margin_value::double / nullif(net, 0) as realized_margin_pct
from priced_lines
join dim_products using (product_id)
