select date_trunc('hour', entered_at) as hour_start,
       count(distinct entry_id) as entry_count,
       count(distinct order_id) as order_count,
       count(distinct entry_id) filter (received_at > entered_at + interval 24 hour) as late_count
from stg_order_entries
group by all
