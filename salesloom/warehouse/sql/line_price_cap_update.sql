with marked as (
    select *,
           order_id in (select order_id from fact_sales_orders where customer_id <= 40) as selected
    from fact_order_line_items
),
updated as (
    select * replace (
        if(selected, 1, quantity) as quantity,
        if(selected, least(unit_price, 200.00), unit_price) as unit_price
    )
    from marked
)
select * exclude selected,
       (quantity::decimal(21, 0) * unit_price * (1 - discount))::decimal(28, 4) as net_price,
       selected
from updated
