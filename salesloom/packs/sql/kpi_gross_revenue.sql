-- uses: located_lines
select year(order_date)::int as year, month(order_date)::int as month, country,
       sum(gross) as gross_revenue
from located_lines
where in_calendar
group by all
