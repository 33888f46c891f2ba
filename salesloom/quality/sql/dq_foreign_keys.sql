with links(table_name, column_name, checked_rows, violations) as (
    select 'dim_sales_reps', 'region_id', count(region_id),
           count(*) filter (region_id not in (select region_id from dim_regions))
    from dim_sales_reps
    union all
    select 'dim_customers', 'region_id', count(region_id),
           count(*) filter (region_id not in (select region_id from dim_regions))
    from dim_customers
    union all
    select 'dim_categories', 'parent_category_id', count(parent_category_id),
           count(*) filter (parent_category_id not in (select category_id from dim_categories))
    from dim_categories
    union all
    select 'dim_products', 'category_id', count(category_id),
           count(*) filter (category_id not in (select category_id from dim_categories))
    from dim_products
    union all
    select 'fact_sales_orders', 'customer_id', count(customer_id),
           count(*) filter (customer_id not in (select customer_id from dim_customers))
    from fact_sales_orders
    union all
    select 'fact_sales_orders', 'sales_rep_id', count(sales_rep_id),
           count(*) filter (sales_rep_id not in (select sales_rep_id from dim_sales_reps))
    from fact_sales_orders
    union all
    select 'fact_sales_orders', 'order_date_id', count(order_date_id),
           count(*) filter (year(order_date_id) not between 2022 and 2026)
    from fact_sales_orders
    union all
    select 'fact_order_line_items', 'order_id', count(order_id),
           count(*) filter (order_id not in (select order_id from fact_sales_orders))
    from fact_order_line_items
    union all
    select 'fact_order_line_items', 'product_id', count(product_id),
           count(*) filter (product_id not in (select product_id from dim_products))
    from fact_order_line_items
    union all
    select 'fact_returns', 'line_item_id', count(line_item_id),
           count(*) filter (line_item_id not in (select line_item_id from fact_order_line_items))
    from fact_returns
    union all
    select 'fact_returns', 'return_date_id', count(return_date_id),
           count(*) filter (year(return_date_id) not between 2022 and 2026)
    from fact_returns
    union all
    select 'fact_quotas', 'sales_rep_id', count(sales_rep_id),
           count(*) filter (sales_rep_id not in (select sales_rep_id from dim_sales_reps))
    from fact_quotas
    union all
    select 'fact_quotas', 'period_start_id', count(period_start_id),
           count(*) filter (year(period_start_id) not between 2022 and 2026)
    from fact_quotas
    union all
    select 'fact_quotas', 'period_end_id', count(period_end_id),
           count(*) filter (year(period_end_id) not between 2022 and 2026)
    from fact_quotas
    union all
    select 'rep_customer_assignments', 'sales_rep_id', count(sales_rep_id),
           count(*) filter (sales_rep_id not in (select sales_rep_id from dim_sales_reps))
    from rep_customer_assignments
    union all
    select 'rep_customer_assignments', 'customer_id', count(customer_id),
           count(*) filter (customer_id not in (select customer_id from dim_customers))
    from rep_customer_assignments
    union all
    select 'product_promotions', 'product_id', count(product_id),
           count(*) filter (product_id not in (select product_id from dim_products))
    from product_promotions
    union all
    select 'product_promotions', 'start_date_id', count(start_date_id),
           count(*) filter (year(start_date_id) not between 2022 and 2026)
    from product_promotions
    union all
    select 'product_promotions', 'end_date_id', count(end_date_id),
           count(*) filter (year(end_date_id) not between 2022 and 2026)
    from product_promotions
)
from links
