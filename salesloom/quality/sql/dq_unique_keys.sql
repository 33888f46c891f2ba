with tallies(table_name, key_columns, uses) as (
    select 'dim_regions', 'region_id', map_values(histogram(region_id))
    from dim_regions
    union all
    select 'dim_categories', 'category_id', map_values(histogram(category_id))
    from dim_categories
    union all
    select 'dim_sales_reps', 'sales_rep_id', map_values(histogram(sales_rep_id))
    from dim_sales_reps
    union all
    select 'dim_customers', 'customer_id', map_values(histogram(customer_id))
    from dim_customers
    union all
    select 'dim_products', 'product_id', map_values(histogram(product_id))
    from dim_products
    union all
    select 'fact_sales_orders', 'order_id', map_values(histogram(order_id))
    from fact_sales_orders
    union all
    select 'fact_order_line_items', 'line_item_id', map_values(histogram(line_item_id))
    from fact_order_line_items
    union all
    select 'fact_returns', 'return_id', map_values(histogram(return_id))
    from fact_returns
    union all
    select 'fact_quotas', 'quota_id', map_values(histogram(quota_id))
    from fact_quotas
    union all
    select 'rep_customer_assignments', 'assignment_id', map_values(histogram(assignment_id))
    from rep_customer_assignments
    union all
    select 'product_promotions', 'promotion_id', map_values(histogram(promotion_id))
    from product_promotions
    union all
    select 'dim_sales_reps', 'employee_code', map_values(histogram(employee_code))
    from dim_sales_reps
    union all
    select 'dim_customers', 'customer_code', map_values(histogram(customer_code))
    from dim_customers
    union all
    select 'dim_products', 'sku', map_values(histogram(sku))
    from dim_products
    union all
    select 'dim_regions', 'country,region_name,territory',
           map_values(histogram([country, region_name, territory]))
    from dim_regions
)
select table_name, key_columns,
       coalesce(len([n for n in uses if n > 1]), 0) as duplicate_values,
       coalesce(list_sum(uses) - len(uses), 0)::bigint as surplus_rows
from tallies
