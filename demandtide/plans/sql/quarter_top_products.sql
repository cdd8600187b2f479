-- The five best sellers per category and quarter.
with sold as (
    select *
    from order_lines join shop_orders using (order_id)
    where quantity is not null and order_date is not null
),
quarterly as (
    select
        category,
        year(order_date)::int as year,
        quarter(order_date)::int as quarter,
        product_id,
        sum(quantity)::bigint as quantity
    from sold left join products using (product_id)
    group by all
)
select
    category,
    year,
    quarter,
    row_number() over (season order by quantity desc, product_id)::int as position,
    product_id,
    quantity,
    quantity / sum(quantity) over season as share
from quarterly
where quantity > 0
window season as (partition by category, year, quarter)
qualify position <= 5
