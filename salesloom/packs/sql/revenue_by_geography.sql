-- uses: located_lines
select country, region_name, territory, sum(net) as net_revenue
from located_lines
group by all
