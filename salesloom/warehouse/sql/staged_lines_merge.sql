-- uses: checked_entries
with winners as (
    select distinct on (line_item_id)
           line_item_id, order_id, product_id, quantity, unit_price, discount
    from checked_entries
    where reject_reason is null
    order by entered_at desc, entry_id desc
),
stored as (from fact_order_line_items),
changes as (from winners except from stored),
merged as (
    select *, 'unchanged' as action from stored anti join changes using (line_item_id)
    union all
    select *, 'updated' from changes semi join stored using (line_item_id)
    union all
    select *, 'inserted' from changes anti join stored using (line_item_id)
)
select * exclude action,
       (quantity::decimal(21, 0) * unit_price * (1 - discount))::decimal(28, 4) as net_price,
       action
from merged
