-- uses: lines_per_return
select category_id,
       100 * avg(1 - unit_cost::double / nullif(unit_price, 0)) as avg_margin,
       100 * sum(units_returned) / nullif(sum(units_sold), 0) as return_rate
from lines_per_return
group by all
having avg_margin < 50 or return_rate > 10
