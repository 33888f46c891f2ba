-- uses: summary_sales
from summary_sales
