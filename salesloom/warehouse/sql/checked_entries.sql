with tidy as (
    select distinct
           entry_id, entered_at, received_at,
           order_id, line_item_id, customer_id, sales_rep_id, product_id,
           trim(order_date, ' ') as ordered,
           nullif(trim(shipping_date, ' '), '') as shipped,
           coalesce(nullif(trim(status, ' '), ''), 'Pending') as status,
           trim(quantity, ' ') as units,
           trim(unit_price, ' ') as price,
           coalesce(nullif(trim(discount, ' '), ''), '0') as reduction
    from stg_order_entries
),
typed as (
    select *,
           if(regexp_full_match(ordered, '\d{4}-\d\d-\d\d'),
              try_cast(ordered as date), null) as order_date,
           if(regexp_full_match(shipped, '\d{4}-\d\d-\d\d') and shipped >= '0001',
              try_cast(shipped as date), null) as shipping_date,
           if(regexp_full_match(units, '\d{1,9}'),
              try_cast(units as int), null) as quantity,
           if(regexp_full_match(price, '\d{1,8}(\.\d\d?)?'),
              try_cast(price as decimal(10, 2)), null) as unit_price,
           if(regexp_full_match(reduction, '\d{1,8}(\.\d\d?)?'),
              try_cast(reduction as decimal(5, 2)), null) as discount
    from tidy
)
select *,
       case
           when list_count([order_id, line_item_id, customer_id, sales_rep_id, product_id]) < 5
               then 'missing_id'
           when order_date is null or year(order_date) not between 2022 and 2026
                or (shipped is not null and shipping_date is null) then 'bad_date'
           when length(status) > 50 then 'bad_status'
           when coalesce(quantity, 0) = 0 then 'bad_quantity'
           when coalesce(unit_price, 0) = 0 then 'bad_price'
           when discount is null or discount > 1 then 'bad_discount'
           when customer_id not in (select customer_id from dim_customers) then 'unknown_customer'
           when sales_rep_id not in (select sales_rep_id from dim_sales_reps) then 'unknown_rep'
           when product_id not in (select product_id from dim_products) then 'unknown_product'
       end as reject_reason
from typed
