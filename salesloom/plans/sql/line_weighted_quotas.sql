-- uses: ordered_lines
select sales_rep_id, sum(net) as revenue, sum(quota_amount) as quota
from ordered_lines
join fact_quotas using (sales_rep_id)
semi join dim_sales_reps using (sales_rep_id)
where order_date between period_start and period_end
group by all
