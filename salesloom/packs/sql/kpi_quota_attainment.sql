-- uses: line_weighted_quotas
select sales_rep_id, 100 * revenue::double / nullif(quota, 0) as quota_attainment
from line_weighted_quotas
