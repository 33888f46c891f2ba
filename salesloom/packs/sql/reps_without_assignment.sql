-- uses: report_dates
select sales_rep_id, full_name
from dim_sales_reps
anti join (
    from rep_customer_assignments
    where end_date is null or end_date >= (select half_year_ago from report_dates)
) using (sales_rep_id)
