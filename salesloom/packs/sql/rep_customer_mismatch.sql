with in_force as (
    select order_id, assignment.sales_rep_id as assigned_id
    from fact_sales_orders
    join rep_customer_assignments as assignment using (customer_id)
    where order_date between start_date and coalesce(end_date, order_date)
),
orders as (
    select * rename (sales_rep_id as taker_id) from fact_sales_orders
)
select order_id, order_date, customer_id, customer_name,
       taker_id as order_sales_rep_id,
       (select full_name from dim_sales_reps where sales_rep_id = taker_id)
           as order_sales_rep_name,
       assigned_id as assigned_sales_rep_id,
       (select full_name from dim_sales_reps where sales_rep_id = assigned_id)
           as assigned_sales_rep_name
from orders
join dim_customers using (customer_id)
left join in_force using (order_id)
where assigned_id is distinct from taker_id
