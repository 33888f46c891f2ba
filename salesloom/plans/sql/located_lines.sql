-- uses: ordered_lines
select *
from ordered_lines
join dim_customers using (customer_id)
join dim_regions using (region_id)
