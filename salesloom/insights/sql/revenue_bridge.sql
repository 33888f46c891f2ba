-- uses: priced_lines, report_dates
with sales as (
    select category_id, product_id, year(order_date) as year, quarter(order_date) as quarter,
           sum(quantity) as units, sum(net) as net
    from priced_lines
    join fact_sales_orders using (order_id)
    join dim_products using (product_id)
    where discount is not null
    group by all
),
compared as (
    select category_id, year, quarter,
           coalesce(sales.units, 0) as u, coalesce(before.units, 0) as u0,
           coalesce(sales.net, 0) as r, coalesce(before.net, 0) as r0,
           (r0 * 10000)::hugeint * (u - u0) as scaled,
           if(u > 0 and u0 > 0, sign(scaled) * ((abs(scaled) + 50 * u0) // (100 * u0)), null)
               ::decimal(30, 0) * 0.01 as volume
    from sales
    full join (select * replace (year + 1 as year) from sales) before
         using (category_id, product_id, year, quarter)
)
select category_id, year::int as year, quarter::int as quarter,
       sum(r0) as prior_revenue,
       coalesce(sum(volume), 0) as volume_effect,
       coalesce(sum(r - r0 - volume), 0) as price_effect,
       coalesce(sum(r - r0) filter (volume is null), 0) as assortment_effect,
       sum(r) as revenue
from compared
where make_date(year, 3 * quarter - 2, 1) <= (select newest from report_dates)
group by all
