-- uses: latest_quarter_revenue
with quotas as (
    select sales_rep_id, date_trunc('quarter', period_start) as quarter_start,
           sum(quota_amount) as quota
    from fact_quotas
    group by all
)
select sales_rep_id, full_name, region_name, net as revenue, quota,
       net::double / nullif(quota, 0) as attainment,
       (rank() over (region order by attainment desc nulls last))::int as rank_in_region,
       avg(attainment) over region as region_avg
from latest_quarter_revenue
left join quotas using (sales_rep_id, quarter_start)
window region as (partition by region_name)
