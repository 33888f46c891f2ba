-- uses: ordered_lines
with orders as (
    select region_name, year(order_date)::int as year, quarter(order_date)::int as quarter,
           order_date, order_id, sum(net) as order_revenue
    from ordered_lines
    join dim_sales_reps using (sales_rep_id)
    join dim_regions using (region_id)
    where in_calendar
    group by all
)
select * exclude order_date, sum(order_revenue) over so_far as running_total
from orders
window so_far as (partition by region_name, year, quarter order by order_date, order_id)
