-- uses: located_lines, report_dates
with strong_regions as (
    select region_id
    from located_lines
    where order_date >= (select year_ago from report_dates)
    group by all
    having sum(net) > 1000000
)
select product_id, product_name
from dim_products
anti join (from located_lines semi join strong_regions using (region_id)) using (product_id)
