-- uses: ordered_lines, report_dates
select product_id, sku, product_name, category_id, is_active
from dim_products
anti join (
    from ordered_lines where order_date >= (select year_ago from report_dates)
) using (product_id)
where is_active
