-- uses: checked_entries
select entry_id, order_id, line_item_id,
       order_date, shipping_date, status, quantity, unit_price, discount
from checked_entries
where reject_reason is null
union all by name
select entry_id, order_id, line_item_id, reject_reason
from checked_entries
where reject_reason is not null
