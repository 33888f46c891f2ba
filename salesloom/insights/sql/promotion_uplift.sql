-- uses: ordered_lines
with pairs as (
    select promotion_id, product_id, quantity, net,
           order_date between start_date and end_date as during,
           start_date - order_date between 1 and end_date - start_date + 1 as just_before
    from product_promotions
    left join ordered_lines using (product_id)
)
select promotion_id, product_id,
       coalesce(sum(quantity) filter (during), 0)::bigint as promo_units,
       coalesce(sum(quantity) filter (just_before), 0)::bigint as baseline_units,
       coalesce(sum(net) filter (during), 0) as promo_revenue,
       coalesce(sum(net) filter (just_before), 0) as baseline_revenue,
       100 * (promo_units - baseline_units) / nullif(baseline_units, 0) as uplift_pct
from pairs
group by all
