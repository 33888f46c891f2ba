with filled as (
    unpivot (
        select 'dim_regions' as table_name, count(*) as row_count, count(columns(*))
        from dim_regions
    ) on columns(* exclude (table_name, row_count))
    union all
    unpivot (
        select 'dim_categories' as table_name, count(*) as row_count, count(columns(*))
        from dim_categories
    ) on columns(* exclude (table_name, row_count))
    union all
    unpivot (
        select 'dim_sales_reps' as table_name, count(*) as row_count, count(columns(*))
        from dim_sales_reps
    ) on columns(* exclude (table_name, row_count))
    union all
    unpivot (
        select 'dim_customers' as table_name, count(*) as row_count, count(columns(*))
        from dim_customers
    ) on columns(* exclude (table_name, row_count))
    union all
    unpivot (
        select 'dim_products' as table_name, count(*) as row_count, count(columns(*))
        from dim_products
    ) on columns(* exclude (table_name, row_count))
    union all
    unpivot (
        select 'fact_sales_orders' as table_name, count(*) as row_count, count(columns(*))
        from fact_sales_orders
    ) on columns(* exclude (table_name, row_count))
    union all
    unpivot (
        select 'fact_order_line_items' as table_name, count(*) as row_count, count(columns(*))
        from fact_order_line_items
    ) on columns(* exclude (table_name, row_count))
    union all
    unpivot (
        select 'fact_returns' as table_name, count(*) as row_count, count(columns(*))
        from fact_returns
    ) on columns(* exclude (table_name, row_count))
    union all
    unpivot (
        select 'fact_quotas' as table_name, count(*) as row_count, count(columns(*))
        from fact_quotas
    ) on columns(* exclude (table_name, row_count))
    union all
    unpivot (
        select 'rep_customer_assignments' as table_name, count(*) as row_count, count(columns(*))
        from rep_customer_assignments
    ) on columns(* exclude (table_name, row_count))
    union all
    unpivot (
        select 'product_promotions' as table_name, count(*) as row_count, count(columns(*))
        from product_promotions
    ) on columns(* exclude (table_name, row_count))
)
select table_name,
       name as column_name,
       name not in ('created_at', 'parent_category_id', 'is_active', 'shipping_date', 'status',
                    'order_total', 'discount', 'return_amount', 'reason',
                    'period_start_id', 'period_end_id', 'start_date_id', 'end_date_id')
           and (table_name, name) <> ('rep_customer_assignments', 'end_date') as is_required,
       row_count,
       row_count - value as null_count
from filled
