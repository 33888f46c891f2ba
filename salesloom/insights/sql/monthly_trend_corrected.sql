-- uses: summary_sales
select country, region_name, month, total_revenue,
       prev_month_revenue,
       100 * (total_revenue - prev_month_revenue)::double
           / nullif(prev_month_revenue, 0) as mom_change_pct,
       prev_year_revenue,
       100 * (total_revenue - prev_year_revenue)::double
           / nullif(prev_year_revenue, 0) as yoy_change_pct
from summary_sales
left join (
    select country, region_name, (month + interval 1 month)::date as month,
           total_revenue as prev_month_revenue
    from summary_sales
) using (country, region_name, month)
left join (
    select country, region_name, (month + interval 1 year)::date as month,
           total_revenue as prev_year_revenue
    from summary_sales
) using (country, region_name, month)
