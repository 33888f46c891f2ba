select order_id, order_date, shipping_date
from fact_sales_orders
join dim_customers using (customer_id)
join dim_regions using (region_id)
where country = 'Germany' and shipping_date > order_date + 14
