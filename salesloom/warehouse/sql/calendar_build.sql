with days as (
    select day::date as date_id
    from generate_series(date '2022-01-01', date '2026-12-31', interval 1 day) as series(day)
)
select date_id,
       year(date_id)::int as year,
       quarter(date_id)::int as quarter,
       month(date_id)::int as month,
       monthname(date_id) as month_name,
       (count(*) filter (dayofweek(date_id) = 0 or dayofyear(date_id) = 1) over in_year)::int
           as week_number,
       dayofweek(date_id)::int + 1 as day_of_week,
       dayname(date_id) as day_name,
       isodow(date_id) <= 5 as is_business_day,
       (select count(*) from fact_sales_orders where order_date_id = date_id) as order_count
from days
window in_year as (partition by year(date_id) order by date_id)
