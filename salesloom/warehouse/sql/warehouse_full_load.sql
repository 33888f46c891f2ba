with regions as (
    from dim_regions
    qualify region_id = min(region_id) over (partition by country, region_name, territory)
),
categories as (
    from dim_categories
    where parent_category_id is null
       or parent_category_id in (select category_id from dim_categories)
),
reps as (
    from (select distinct on (employee_code) * from dim_sales_reps order by sales_rep_id)
    semi join regions using (region_id)
),
customers as (
    from (select distinct on (customer_code) * from dim_customers order by customer_id)
    semi join regions using (region_id)
    where credit_limit >= 0 and tier in ('Gold', 'Silver', 'Bronze')
),
products as (
    from (select distinct on (sku) * from dim_products order by product_id)
    semi join categories using (category_id)
    where least(unit_cost, list_price) > 0
),
orders as (
    from fact_sales_orders
    semi join customers using (customer_id)
    semi join reps using (sales_rep_id)
    where year(order_date_id) between 2022 and 2026
),
lines as (
    from fact_order_line_items
    semi join orders using (order_id)
    semi join products using (product_id)
    where quantity > 0 and unit_price > 0 and (discount between 0 and 1) is not false
),
returns as (
    from fact_returns
    semi join lines using (line_item_id)
    where quantity > 0 and year(return_date_id) between 2022 and 2026
),
quotas as (
    from fact_quotas
    semi join reps using (sales_rep_id)
    where (year(period_start_id) between 2022 and 2026) is not false
      and (year(period_end_id) between 2022 and 2026) is not false
),
assignments as (
    from rep_customer_assignments
    semi join reps using (sales_rep_id)
    semi join customers using (customer_id)
),
promotions as (
    from product_promotions
    semi join products using (product_id)
    where discount_rate between 0 and 1
      and (year(start_date_id) between 2022 and 2026) is not false
      and (year(end_date_id) between 2022 and 2026) is not false
),
counts(table_name, rows_read, rows_loaded) as (
    select 'dim_regions', count(*), (select count(*) from regions) from dim_regions
    union all
    select 'dim_categories', count(*), (select count(*) from categories) from dim_categories
    union all
    select 'dim_sales_reps', count(*), (select count(*) from reps) from dim_sales_reps
    union all
    select 'dim_customers', count(*), (select count(*) from customers) from dim_customers
    union all
    select 'dim_products', count(*), (select count(*) from products) from dim_products
    union all
    select 'fact_sales_orders', count(*), (select count(*) from orders) from fact_sales_orders
    union all
    select 'fact_order_line_items', count(*), (select count(*) from lines)
    from fact_order_line_items
    union all
    select 'fact_returns', count(*), (select count(*) from returns) from fact_returns
    union all
    select 'fact_quotas', count(*), (select count(*) from quotas) from fact_quotas
    union all
    select 'rep_customer_assignments', count(*), (select count(*) from assignments)
    from rep_customer_assignments
    union all
    select 'product_promotions', count(*), (select count(*) from promotions) from product_promotions
)
select *, rows_read - rows_loaded as rows_rejected from counts
