with grid as (
    select sales_rep_id,
           unnest(generate_series(date '2022-01-01', date '2024-12-31', interval 3 month))::date
               as first_day
    from dim_sales_reps
)
select sales_rep_id,
       first_day as period_start,
       (first_day + interval 3 month)::date - 1 as period_end,
       count(quota_id) as quota_rows,
       sum(quota_amount) as quota_amount
from grid
left join (
    select *, date_trunc('quarter', period_start)::date as first_day from fact_quotas
) using (sales_rep_id, first_day)
group by all
