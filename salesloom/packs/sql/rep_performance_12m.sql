-- uses: ordered_lines, report_dates
select sales_rep_id, employee_code, full_name as sales_rep_name,
       count(distinct order_id) as order_count,
       count(distinct customer_id) as distinct_customers,
       sum(net) as net_revenue,
       net_revenue::double / order_count as avg_order_value
from ordered_lines
join dim_sales_reps using (sales_rep_id)
semi join dim_customers using (customer_id)
where order_date >= (select year_ago from report_dates)
group by all
