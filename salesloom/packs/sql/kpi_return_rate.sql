-- uses: lines_per_return
select product_name, 100 * sum(units_returned) / nullif(sum(units_sold), 0) as return_rate
from lines_per_return
group by all
