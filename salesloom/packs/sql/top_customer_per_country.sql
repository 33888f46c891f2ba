-- uses: located_lines, report_dates
select distinct on (country) customer_id, customer_name, country, tier, sum(net) as revenue, 1 as rn
from located_lines
where year(order_date) = (select year(newest) from report_dates)
group by all
order by revenue desc nulls last, customer_id
