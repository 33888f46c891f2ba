-- uses: summary_sales
with quotas as (
    select country, region_name, date_trunc('quarter', period_start) as quarter_start,
           sum(quota_amount) as quarter_quota
    from fact_quotas
    join dim_sales_reps using (sales_rep_id)
    join dim_regions using (region_id)
    group by all
)
select country, region_name, month, total_revenue, gross_margin, order_count,
       total_revenue::double / order_count as avg_order_value,
       quarter_quota,
       100 * (3 * total_revenue)::double / nullif(quarter_quota, 0) as quota_attainment_pct
from (select *, date_trunc('quarter', month) as quarter_start from summary_sales)
left join quotas using (country, region_name, quarter_start)
