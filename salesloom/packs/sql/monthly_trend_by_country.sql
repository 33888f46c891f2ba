-- uses: located_lines
with dated as (
    select country, year(order_date)::int as year, month(order_date)::int as month, net
    from located_lines
    where in_calendar
)
select country, year, month,
       sum(net) as revenue,
       lag(sum(net)) over in_country as prev_revenue,
       revenue - prev_revenue as diff
from dated
group by country, year, month
window in_country as (partition by country order by year, month)
