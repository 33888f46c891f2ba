with texts(table_name, column_name, max_length, lengths) as (
    select 'dim_regions', 'country', 50, list(length(country)) from dim_regions
    union all
    select 'dim_regions', 'region_name', 50, list(length(region_name)) from dim_regions
    union all
    select 'dim_regions', 'territory', 50, list(length(territory)) from dim_regions
    union all
    select 'dim_categories', 'category_name', 100, list(length(category_name)) from dim_categories
    union all
    select 'dim_sales_reps', 'employee_code', 20, list(length(employee_code)) from dim_sales_reps
    union all
    select 'dim_sales_reps', 'full_name', 100, list(length(full_name)) from dim_sales_reps
    union all
    select 'dim_customers', 'customer_code', 20, list(length(customer_code)) from dim_customers
    union all
    select 'dim_customers', 'customer_name', 100, list(length(customer_name)) from dim_customers
    union all
    select 'dim_customers', 'tier', 10, list(length(tier)) from dim_customers
    union all
    select 'dim_products', 'sku', 50, list(length(sku)) from dim_products
    union all
    select 'dim_products', 'product_name', 100, list(length(product_name)) from dim_products
    union all
    select 'fact_sales_orders', 'status', 50, list(length(status)) from fact_sales_orders
    union all
    select 'fact_returns', 'reason', 100, list(length(reason)) from fact_returns
    union all
    select 'product_promotions', 'promotion_name', 100, list(length(promotion_name))
    from product_promotions
)
select table_name, column_name, max_length,
       list_max(lengths)::int as longest,
       coalesce(list_count(lengths), 0) as checked_rows,
       coalesce(len([n for n in lengths if n > max_length]), 0) as violations
from texts
