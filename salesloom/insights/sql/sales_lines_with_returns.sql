-- uses: sales_lines
select sales_lines.*, coalesce(units, 0) as returned, coalesce(amount, 0) as refund
from sales_lines
left join (
    select line_item_id, sum(quantity) as units, sum(return_amount) as amount
    from fact_returns
    group by all
) using (line_item_id)
