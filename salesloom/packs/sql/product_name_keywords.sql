select product_id, product_name
from dim_products
where regexp_matches(product_name, 'Pro|Plus|Max')
