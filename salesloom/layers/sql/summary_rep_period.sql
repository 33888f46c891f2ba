-- uses: sales_lines
select sales_rep_id, sales_rep_name, region_name,
       year(order_date)::int as year,
       quarter(order_date)::int as quarter,
       sum(net) as revenue,
       count(distinct customer_id) as customer_count
from sales_lines
where in_calendar
group by all
