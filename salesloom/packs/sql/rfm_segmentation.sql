-- uses: priced_lines, report_dates
with history as (
    select customer_id, max(order_date) as last_order_date, count(*) as items, sum(net) as spent
    from fact_sales_orders
    left join priced_lines using (order_id)
    group by all
),
everyone as (
    select customer_id, customer_name, last_order_date,
           coalesce(items, 0) as frequency,
           coalesce(spent, 0) as monetary,
           ((select newest from report_dates) - last_order_date)::int as recency
    from dim_customers
    left join history using (customer_id)
)
select *,
       1 + len([n for n in [30, 90, 180, 365] if recency <= n])::int as r_score,
       1 + len([n for n in [1, 3, 5, 10] if frequency >= n])::int as f_score,
       1 + len([n for n in [0.0001, 1000, 2000, 5000] if monetary >= n])::int as m_score,
       case when f_score >= 4 then if(r_score >= 4, 'Champions', 'Loyal')
            when f_score = 3 and r_score <= 2 then 'At Risk'
            else if(r_score = 1, 'Lost', 'New')
       end as segment
from everyone
