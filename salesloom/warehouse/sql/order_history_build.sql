-- uses: checked_entries
with saves as (
    select distinct on (order_id, entered_at) *
    from checked_entries
    where reject_reason is null
    order by entry_id desc
),
changes as (
    select *, (customer_id, sales_rep_id, order_date, shipping_date, status) as state
    from (from fact_sales_orders union all by name from saves)
    qualify state is distinct from
            lag(state) over (partition by order_id order by entered_at nulls first)
)
select order_id,
       (row_number() over in_turn)::int as version,
       customer_id, sales_rep_id, order_date, shipping_date, status,
       entered_at as valid_from,
       lead(entered_at) over in_turn as valid_to,
       valid_to is null as is_current
from changes
window in_turn as (partition by order_id order by entered_at nulls first)
