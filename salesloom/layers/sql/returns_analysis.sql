-- uses: summary_returns, summary_sales_category
select category_name, country, reason, month, return_count, total_units_returned, units_sold,
       100 * total_units_returned / nullif(units_sold, 0) as return_rate_pct,
       total_return_value
from summary_returns
left join summary_sales_category using (category_name, country, month)
