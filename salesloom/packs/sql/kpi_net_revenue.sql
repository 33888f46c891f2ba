-- uses: ordered_lines
select year(order_date)::int as year, quarter(order_date)::int as quarter, category_id,
       sum(net) as net_revenue
from ordered_lines
join dim_products using (product_id)
where in_calendar
group by all
