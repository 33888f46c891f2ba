with orders as (
    select order_id,
           last(coalesce(nullif(trim(status, ' '), ''), 'Pending') order by entered_at, entry_id)
               as status,
           min(entered_at) as first_entered_at,
           max(entered_at) as last_entered_at
    from stg_order_entries
    where order_id is not null
    group by all
)
select order_id, status, status in ('Pending', 'Partially Delivered') as is_open,
       first_entered_at, last_entered_at
from orders
