-- uses: located_lines
select country, region_name, sum(net) as total_revenue
from located_lines
group by all
