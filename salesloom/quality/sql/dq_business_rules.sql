with assignments as (
    select assignment_id, customer_id, start_date, coalesce(end_date, date 'infinity') as until
    from rep_customer_assignments
)
select 'fact_sales_orders' as table_name, 'shipped_before_ordered' as rule_name, order_id as row_id
from fact_sales_orders where shipping_date < order_date
union all
select 'fact_sales_orders', 'date_key_differs', order_id
from fact_sales_orders where order_date_id <> order_date
union all
select 'fact_sales_orders', 'no_lines', order_id
from fact_sales_orders anti join fact_order_line_items using (order_id)
union all
select 'fact_order_line_items', 'over_returned', line_item_id
from fact_order_line_items as sold
where quantity < (select sum(quantity) from fact_returns where line_item_id = sold.line_item_id)
union all
select 'fact_returns', 'returned_before_ordered', return_id
from fact_returns
join fact_order_line_items using (line_item_id)
join fact_sales_orders using (order_id)
where return_date < order_date
union all
select 'fact_returns', 'date_key_differs', return_id
from fact_returns where return_date_id <> return_date
union all
select 'fact_quotas', 'reversed_period', quota_id
from fact_quotas where period_end < period_start
union all
select 'product_promotions', 'reversed_period', promotion_id
from product_promotions where end_date < start_date
union all
select 'rep_customer_assignments', 'reversed_period', assignment_id
from assignments where until < start_date
union all
select 'rep_customer_assignments', 'overlap', this.assignment_id
from assignments as this
semi join assignments as other
    on this.customer_id = other.customer_id
    and this.assignment_id <> other.assignment_id
    and greatest(this.start_date, other.start_date) <= least(this.until, other.until)
