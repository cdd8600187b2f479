-- The cells of the weekday report as points, with the expected scale and their range.
with daily as (
    select order_date, sum(quantity)::bigint as quantity
    from order_lines join shop_orders using (order_id)
    where quantity is not null and order_date is not null
    group by all
),
-- Joining each total back to the day's orders repeats it once per order.
cells as (
    select
        strftime(order_date, '%Y-%m') as year_month,
        isodow(order_date) as weekday,
        (sign(sum(quantity)) * ((200 * abs(sum(quantity)) + count(*)) // (2 * count(*))))::double / 100 as mean
    from daily join shop_orders using (order_date)
    group by all
),
report as (
    select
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
),
points as (
    select year_month, unnest(range(1, 8))::int as weekday, unnest([mon, tue, wed, thu, fri, sat, sun]) as avg_quantity
    from report
)
select
    *,
    1 + 0.3 * (1 - sin(2 * pi() * (weekday - 1) / 7)) as expected_scale,
    min(avg_quantity) over () as lo,
    max(avg_quantity) over () as hi
from points
