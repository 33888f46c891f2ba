-- uses: priced_lines
with recursive ancestry(member, ancestor, next_up, path) as (
    select category_id, category_id, parent_category_id, [category_id] from dim_categories
    union all
    select member, category_id, parent_category_id, list_append(path, category_id)
    from ancestry
    join dim_categories on category_id = next_up
    where not list_contains(path, category_id)
),
own as (
    select category_id, coalesce(sum(net), 0) as own_revenue
    from dim_categories
    left join dim_products using (category_id)
    left join priced_lines using (product_id)
    group by all
),
subtrees as (
    select ancestor, count(*) as subtree_categories, sum(own_revenue) as subtree_revenue
    from ancestry
    join own on category_id = member
    group by all
)
select category_id, category_name,
       root.ancestor as root_category_id,
       len(root.path)::int - 1 as depth,
       subtree_categories, own_revenue, subtree_revenue
from dim_categories
join own using (category_id)
join subtrees on subtrees.ancestor = category_id
left join (from ancestry where next_up is null) as root on root.member = category_id
