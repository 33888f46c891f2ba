-- uses: line_weighted_quotas
from line_weighted_quotas
where revenue >= 1500 and 5 * revenue < 4 * quota
