select max(order_date) as newest,
       (newest + 1 - interval 6 month)::date as half_year_ago,
       (newest + 1 - interval 12 month)::date as year_ago
from fact_sales_orders
