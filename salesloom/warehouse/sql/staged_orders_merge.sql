-- uses: checked_entries
with winners as (
    select distinct on (order_id)
           order_id, customer_id, sales_rep_id, order_date, order_date as order_date_id,
           shipping_date, status
    from checked_entries
    where reject_reason is null
    order by entered_at desc, entry_id desc
),
changes as (
    select winners.*, order_total from winners left join fact_sales_orders using (order_id)
    except
    from fact_sales_orders
)
select *, 'unchanged' as action from fact_sales_orders anti join changes using (order_id)
union all
select *, 'updated' from changes semi join fact_sales_orders using (order_id)
union all
select *, 'inserted' from changes anti join fact_sales_orders using (order_id)
