-- uses: priced_lines
select *, order_total is distinct from previous_total as changed
from (
    select order_id,
           count(line_item_id) as line_count,
           any_value(order_total) as previous_total,
           try_cast(round(sum(net), 2) as decimal(14, 2)) as order_total
    from fact_sales_orders
    left join priced_lines using (order_id)
    group by order_id
)
