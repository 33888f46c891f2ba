-- uses: revenue_by_customer
select * rename (total_revenue as lifetime_value)
from revenue_by_customer
order by lifetime_value desc nulls last, customer_id
limit 5
