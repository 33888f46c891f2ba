-- uses: located_lines, report_dates
select customer_id, customer_code, customer_name, tier as customer_tier, credit_limit,
       country, region_name, territory,
       count(distinct order_id) as order_count, sum(net) as net_revenue
from located_lines
where order_date >= (select year_ago from report_dates)
group by all
order by net_revenue desc nulls last, customer_id
limit 50
