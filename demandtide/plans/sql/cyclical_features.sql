-- Each product's days with weekday, month and day count as sine and cosine.
with daily as (
    select product_id, order_date, sum(quantity)::bigint as quantity
    from order_lines join shop_orders using (order_id)
    where quantity is not null and order_date is not null
    group by all
)
select
    *,
    sin(2 * pi() * (isodow(order_date) - 1) / 7) as weekday_sin,
    cos(2 * pi() * (isodow(order_date) - 1) / 7) as weekday_cos,
    sin(2 * pi() * month(order_date) / 12) as month_sin,
    cos(2 * pi() * month(order_date) / 12) as month_cos,
    sin(2 * pi() * (order_date - date '2020-01-01') / 365) as year_sin,
    cos(2 * pi() * (order_date - date '2020-01-01') / 365) as year_cos
from daily
