-- uses: priced_lines
select line_item_id, order_id, product_id, quantity, unit_price,
       coalesce(discount, 0)::decimal(5, 2) as discount,
       gross::decimal(21, 2) as total_price,
       coalesce(gross - net, 0)::decimal(27, 4) as discount_amount,
       coalesce(net, gross)::decimal(28, 4) as net_price
from priced_lines
