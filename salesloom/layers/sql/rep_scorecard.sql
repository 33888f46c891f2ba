-- uses: summary_rep_period, summary_quota_quarter, report_dates
with this_year as (
    select sales_rep_id,
           sum(revenue) as revenue_ytd,
           sum(revenue) filter (quarter = quarter(newest)) as revenue_qtd
    from summary_rep_period
    join report_dates on year = year(newest)
    group by all
)
select summary_rep_period.*, revenue_ytd, revenue_qtd, quota_amount,
       100 * revenue::double / nullif(quota_amount, 0) as attainment_pct,
       (rank() over best_first)::int as rank_in_region
from summary_rep_period
left join this_year using (sales_rep_id)
left join summary_quota_quarter using (sales_rep_id, year, quarter)
window best_first as (partition by region_name, year, quarter order by revenue desc nulls last)
