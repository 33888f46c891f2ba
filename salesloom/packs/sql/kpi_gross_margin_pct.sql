-- uses: priced_lines
select category_id,
       100 * sum(net - quantity::decimal(21, 0) * unit_cost)::double
           / nullif(sum(net), 0) as gross_margin_percent
from priced_lines
join dim_products using (product_id)
group by all
