-- uses: located_lines
from (
    select customer_id, customer_name, country, sum(net) as revenue from located_lines group by all
)
qualify row_number() over (partition by country order by revenue desc nulls last, customer_id) <= 3
