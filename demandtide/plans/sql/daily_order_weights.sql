-- Each day's units and its number of orders.
with daily as (
    select order_date, sum(quantity)::bigint as quantity
    from order_lines join shop_orders using (order_id)
    where quantity is not null and order_date is not null
    group by all
)
select order_date, quantity, count(*) as n_orders
from daily join shop_orders using (order_date)
group by all
