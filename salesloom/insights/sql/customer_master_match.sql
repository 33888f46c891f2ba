with recursive folded as (
    select customer_id, country,
           nullif(lower(trim(regexp_replace(customer_code, ' +', ' ', 'g'), ' ')), '') as code,
           nullif(lower(trim(regexp_replace(customer_name, ' +', ' ', 'g'), ' ')), '') as name
    from dim_customers
    left join dim_regions using (region_id)
),
links(here, there) as (
    select a.customer_id, b.customer_id from folded a join folded b using (code)
    union all
    select a.customer_id, b.customer_id from folded a join folded b using (name, country)
),
reached(customer_id, here) as (
    select customer_id, customer_id from dim_customers
    union
    select customer_id, there from reached join links using (here)
)
select customer_id, min(here) as master_customer_id, count(*) as group_size
from reached
group by customer_id
