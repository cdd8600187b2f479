-- Plain mean daily sales per product, month and weekday.
with daily as (
    select product_id, order_date, sum(quantity)::bigint as quantity
    from order_lines join shop_orders using (order_id)
    where quantity is not null and order_date is not null
    group by all
),
cells as (
    select
        product_id,
        strftime(order_date, '%Y-%m') as year_month,
        isodow(order_date) as weekday,
        (sign(sum(quantity)) * ((200 * abs(sum(quantity)) + count(*)) // (2 * count(*))))::double / 100 as mean
    from daily
    group by all
)
select
    product_id,
    year_month,
    max(mean) filter (weekday = 1) as mon,
    max(mean) filter (weekday = 2) as tue,
    max(mean) filter (weekday = 3) as wed,
    max(mean) filter (weekday = 4) as thu,
    max(mean) filter (weekday = 5) as fri,
    max(mean) filter (weekday = 6) as sat,
    max(mean) filter (weekday = 7) as sun
from cells
group by all
