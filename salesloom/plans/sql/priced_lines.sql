-- Order lines with their amounts, in types wide enough for any quantity and price.
select *,
       quantity::decimal(21, 0) * unit_price as gross,
       gross * (1 - discount) as net
from fact_order_line_items
