-- uses: summary_sales
select country, region_name, month,
       total_revenue * reps as total_revenue,
       gross_margin * reps as gross_margin,
       order_count * reps as order_count,
       (total_revenue * reps)::double / (order_count * reps) as avg_order_value,
       total_quota,
       100 * (total_revenue * reps)::double / nullif(total_quota, 0) as quota_attainment_pct
from summary_sales
left join lateral (
    select greatest(count(distinct sales_rep_id), 1) as reps, sum(quota_amount) as total_quota
    from fact_quotas
    where date_trunc('quarter', period_start) = date_trunc('quarter', month)
) on true
