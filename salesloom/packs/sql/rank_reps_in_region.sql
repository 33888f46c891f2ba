-- uses: latest_quarter_revenue
with quotas as (
    select sales_rep_id, count(*) as quota_count, max(quota_amount) as quota
    from fact_quotas
    group by all
)
select sales_rep_id, full_name, region_name,
       net * coalesce(quota_count, 1) as revenue,
       quota,
       revenue::double / nullif(quota, 0) as attainment,
       (rank() over (region order by attainment desc nulls last))::int as rank_in_region,
       avg(attainment) over region as region_avg
from latest_quarter_revenue
left join quotas using (sales_rep_id)
window region as (partition by region_name)
