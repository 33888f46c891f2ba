-- uses: checked_entries
with entries as (select *, received_at::date as delivery_date from checked_entries),
candidates as (
    select fact, id, delivery_date, max((entered_at, entry_id)) as recency
    from (unpivot (from entries where reject_reason is null)
          on order_id, line_item_id into name fact value id)
    group by all
),
given(fact, id) as (
    select 'order_id', order_id from fact_sales_orders
    union all
    select 'line_item_id', line_item_id from fact_order_line_items
),
outcomes as (
    select c.fact, c.id, c.delivery_date,
           case
               when bool_or(earlier.recency > c.recency) then 'stale'
               when count(earlier.id) + count(given.id) = 0 then 'inserted'
               else 'replaced'
           end as outcome
    from candidates c
    left join given using (fact, id)
    left join candidates earlier
           on earlier.fact = c.fact and earlier.id = c.id
          and earlier.delivery_date < c.delivery_date
    group by all
),
deliveries as (
    select delivery_date, count(*) as entry_count, count(reject_reason) as rejected_count
    from entries
    group by all
)
select deliveries.*,
       count(*) filter (fact = 'order_id' and outcome = 'inserted') as orders_inserted,
       count(*) filter (fact = 'order_id' and outcome = 'replaced') as orders_replaced,
       count(*) filter (fact = 'order_id' and outcome = 'stale') as orders_stale,
       count(*) filter (fact = 'line_item_id' and outcome = 'inserted') as lines_inserted,
       count(*) filter (fact = 'line_item_id' and outcome = 'replaced') as lines_replaced,
       count(*) filter (fact = 'line_item_id' and outcome = 'stale') as lines_stale
from deliveries
left join outcomes using (delivery_date)
group by all
