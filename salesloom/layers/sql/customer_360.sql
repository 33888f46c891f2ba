-- uses: summary_customer, summary_customer_returns
with newest_assignment as (
    select customer_id, arg_max(sales_rep_id, (start_date, assignment_id)) as sales_rep_id
    from rep_customer_assignments
    group by all
),
buyers as (
    select *, (select max(last_order_date) from summary_customer) - last_order_date as days
    from summary_customer
)
select customer_id, customer_name, lifetime_revenue, total_orders as order_frequency,
       last_order_date, avg_order_value, return_rate_pct, full_name as assigned_rep,
       1 + len([n for n in [30, 90, 180, 365] if days <= n])::int as r_score,
       2 + len([n for n in [3, 5, 10] if total_orders >= n])::int as f_score,
       2 + len([n for n in [1000, 2000, 5000] if lifetime_revenue >= n])::int as m_score,
       case when f_score >= 4 then if(r_score >= 4, 'Champions', 'Loyal')
            when f_score = 3 and r_score <= 2 then 'At Risk'
            else if(r_score = 1, 'Lost', 'New')
       end as rfm_segment
from buyers
join summary_customer_returns using (customer_id)
left join newest_assignment using (customer_id)
left join dim_sales_reps using (sales_rep_id)
