select sales_rep_id,
       year(period_start)::int as year,
       quarter(period_start)::int as quarter,
       sum(quota_amount) as quota_amount
from fact_quotas
group by all
