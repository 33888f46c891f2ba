select customer_id, customer_code, customer_name, tier, credit_limit, country, region_name
from dim_customers
anti join fact_sales_orders using (customer_id)
left join dim_regions using (region_id)
