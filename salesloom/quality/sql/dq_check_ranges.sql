with verdicts(table_name, column_name, holds) as (
    select 'dim_customers', 'credit_limit', list(credit_limit >= 0) from dim_customers
    union all
    select 'dim_customers', 'tier', list(tier in ('Gold', 'Silver', 'Bronze')) from dim_customers
    union all
    select 'dim_products', 'unit_cost', list(unit_cost > 0) from dim_products
    union all
    select 'dim_products', 'list_price', list(list_price > 0) from dim_products
    union all
    select 'fact_order_line_items', 'quantity', list(quantity > 0) from fact_order_line_items
    union all
    select 'fact_order_line_items', 'unit_price', list(unit_price > 0) from fact_order_line_items
    union all
    select 'fact_order_line_items', 'discount', list(discount between 0 and 1)
    from fact_order_line_items
    union all
    select 'fact_returns', 'quantity', list(quantity > 0) from fact_returns
    union all
    select 'product_promotions', 'discount_rate', list(discount_rate between 0 and 1)
    from product_promotions
)
select table_name, column_name,
       coalesce(list_count(holds), 0) as checked_rows,
       coalesce(len([verdict for verdict in holds if not verdict]), 0) as violations
from verdicts
