with baskets as (
    select order_id,
           list_sort(list(concat_ws('|', product_id, quantity, unit_price, discount))) as basket
    from fact_order_line_items
    group by all
)
select order_id, customer_id, order_date,
       min(order_id) over alike as first_order_id,
       count(*) over alike as group_size
from fact_sales_orders
join baskets using (order_id)
window alike as (partition by customer_id, order_date, basket)
qualify order_id > first_order_id
