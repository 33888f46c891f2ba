-- Whole cents keep the comparison and the rounding exact.
with cents as (
    select *,
           (100 * (list_price - unit_cost))::bigint * sign(list_price) as profit,
           (100 * abs(list_price))::bigint as price
    from dim_products
)
select product_id, product_name, unit_cost, list_price,
       ((2000 * profit + price) // (2 * price) * 0.1)::decimal(18, 1) as margin_percent
from cents
where 10 * profit > 3 * price
