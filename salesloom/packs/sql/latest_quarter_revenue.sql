-- uses: priced_lines, report_dates
select sales_rep_id, full_name, region_name,
       date_trunc('quarter', order_date) as quarter_start,
       sum(net) as net
from fact_sales_orders
join dim_sales_reps using (sales_rep_id)
join dim_regions using (region_id)
left join priced_lines using (order_id)
where year(order_date) >= 2022
  and quarter_start
      = (select date_trunc('quarter', least(newest, date '2026-12-31')) from report_dates)
group by all
