-- uses: summary_product, summary_product_returns
select product_id, sku, product_name, category_name, units_sold,
       revenue as net_revenue,
       margin_pct as gross_margin_pct,
       100 * total_units_returned / nullif(total_units_sold, 0) as return_rate_pct,
       (rank() over best_first)::int as category_rank
from summary_product
join summary_product_returns using (product_id)
window best_first as (partition by category_name order by revenue desc nulls last)
