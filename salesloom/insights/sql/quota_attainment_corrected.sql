-- uses: priced_lines
select quota_id, quota.sales_rep_id, period_start, period_end, quota_amount,
       count(distinct order_id) as order_count,
       coalesce(sum(net), 0) as revenue,
       100 * revenue::double / nullif(any_value(quota_amount), 0) as attainment_pct
from fact_quotas as quota
left join fact_sales_orders as taken
    on taken.sales_rep_id = quota.sales_rep_id and order_date between period_start and period_end
left join priced_lines using (order_id)
group by all
