-- uses: monthly_trend_by_country
select * rename (diff as change), diff::double / nullif(prev_revenue, 0) as pct_change
from monthly_trend_by_country
