select customer_id, tier, count(*) / count(distinct quarter(order_date)) as order_frequency
from fact_sales_orders
join dim_customers using (customer_id)
where year(order_date) between 2022 and 2026
group by all
