with reps as (
    select sales_rep_id, row_number() over (order by sales_rep_id) - 1 as seat from dim_sales_reps
),
customers as (
    select customer_id, row_number() over (order by customer_id) as assignment_id
    from dim_customers
)
select assignment_id, sales_rep_id, customer_id,
       date '2022-01-01' as start_date, null::date as end_date
from customers
join reps on seat = (assignment_id - 1) % (select nullif(count(*), 0) from reps)
