-- Each product's first five selling days.
with daily as (
    select product_id, order_date, sum(quantity)::bigint as quantity
    from order_lines join shop_orders using (order_id)
    where quantity is not null and order_date is not null
    group by all
)
select
    product_id,
    row_number() over (partition by product_id order by order_date)::int as position,
    order_date,
    quantity
from daily
qualify position <= 5
