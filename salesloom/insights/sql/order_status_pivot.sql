with orders as (
    select country, date_trunc('month', order_date)::date as month,
           coalesce(nullif(trim(status, ' '), ''), 'Pending') as spelling,
           if(strlen(spelling) = length(spelling), lower(spelling), spelling) as state
    from fact_sales_orders
    join dim_customers using (customer_id)
    join dim_regions using (region_id)
)
select country, month,
       count(*) filter (state = 'pending') as pending,
       count(*) filter (state = 'in transit') as in_transit,
       count(*) filter (state = 'partially delivered') as partially_delivered,
       count(*) filter (state = 'invoiced') as invoiced,
       count(*) filter (state = 'closed') as closed,
       count(*) filter (state = 'cancelled') as cancelled,
       count(*) - pending - in_transit - partially_delivered - invoiced - closed - cancelled
           as other_status,
       count(*) as order_count
from orders
group by all
