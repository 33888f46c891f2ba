-- uses: priced_lines
select *, order_date between date '2022-01-01' and date '2026-12-31' as in_calendar
from priced_lines
join fact_sales_orders using (order_id)
