-- uses: dq_null_profile
with defaults(column_name, default_value) as (
    values ('is_active', 'true'), ('status', 'Pending'), ('discount', '0')
)
select table_name, column_name, default_value, row_count, null_count as defaulted_rows
from dq_null_profile
join defaults using (column_name)
