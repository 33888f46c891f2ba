-- uses: priced_lines
with judged as (
    select gross, net,
           case
               when order_id not in (select order_id from fact_sales_orders) then 'unknown_order'
               when customer_code is null then 'unknown_customer'
               when region_id not in (select region_id from dim_regions) then 'unknown_region'
               when sales_rep_id not in (select sales_rep_id from dim_sales_reps) then 'unknown_rep'
               when sku is null then 'unknown_product'
               when category_id not in (select category_id from dim_categories)
                   then 'unknown_category'
               else if(discount is null, 'no_discount', 'reported')
           end as verdict
    from priced_lines
    left join fact_sales_orders using (order_id)
    left join dim_customers using (customer_id)
    left join dim_products using (product_id)
)
select verdict, count(*) as line_count, sum(gross) as gross_amount, sum(net) as net_amount
from judged
group by all
