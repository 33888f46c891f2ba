-- uses: located_lines
select *,
       date_trunc('month', order_date)::date as month,
       quantity::decimal(21, 0) * unit_cost as goods_cost
from located_lines
join (select sales_rep_id, full_name as sales_rep_name from dim_sales_reps) using (sales_rep_id)
join (select * exclude created_at from dim_products) using (product_id)
join dim_categories using (category_id)
