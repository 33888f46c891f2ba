select customer_code, customer_name, tier, credit_limit, country, region_name
from dim_customers
join dim_regions using (region_id)
where (country, tier) = ('Germany', 'Gold') and credit_limit > 50000
