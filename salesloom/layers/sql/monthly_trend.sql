-- uses: summary_sales
select country, region_name, month, total_revenue, order_count,
       total_revenue::double / order_count as avg_order_value,
       lag(total_revenue) over in_country as prev_month_revenue,
       100 * (total_revenue - prev_month_revenue)::double
           / nullif(prev_month_revenue, 0) as mom_change_pct
from summary_sales
window in_country as (partition by country order by month, region_name)
