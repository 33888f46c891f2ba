-- uses: priced_lines
with turns as (
    select customer_id, start_date as turn from rep_customer_assignments
    union
    select customer_id, end_date + 1 from rep_customer_assignments where end_date is not null
),
owners as (
    select distinct on (t.customer_id, turn) t.customer_id, turn, sales_rep_id
    from turns t
    left join rep_customer_assignments a
           on a.customer_id = t.customer_id and turn between start_date and coalesce(end_date, turn)
    order by start_date desc, assignment_id desc
),
handovers as (
    from owners
    qualify sales_rep_id is distinct from
            lag(sales_rep_id) over (partition by customer_id order by turn)
),
runs as (
    select customer_id, sales_rep_id, turn as valid_from,
           lead(turn) over (partition by customer_id order by turn) - 1 as valid_to
    from handovers
)
select runs.*, count(distinct o.order_id) as order_count, coalesce(sum(net), 0) as revenue
from runs
left join fact_sales_orders o
       on o.customer_id = runs.customer_id
      and order_date between valid_from and coalesce(valid_to, order_date)
left join priced_lines using (order_id)
where runs.sales_rep_id is not null
group by all
