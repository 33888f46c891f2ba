with items as (
    select *, count(*) over (partition by product_id) as orders
    from (
        select distinct order_id, product_id
        from fact_order_line_items
        semi join fact_sales_orders using (order_id)
        semi join dim_products using (product_id)
    )
),
pairs as (
    select a.product_id as product_a, b.product_id as product_b, count(*) as pair_orders,
           a.orders as orders_a, b.orders as orders_b
    from items a
    join items b on a.order_id = b.order_id and a.product_id < b.product_id
    group by all
)
select *,
       pair_orders / orders_a as confidence_a_to_b,
       pair_orders / orders_b as confidence_b_to_a,
       pair_orders * (select count(distinct order_id) from items) / (orders_a * orders_b) as lift
from pairs
where pair_orders >= 3
