-- Real orders per day beside the two noise-free demand curves.
with calendar as (
    select unnest(generate_series(
        make_date(year(min(order_date)), 1, 1), make_date(year(max(order_date)), 12, 31), interval 1 day
    ))::date as order_date
    from shop_orders
),
days as (
    select
        order_date,
        count(order_id) as n_orders,
        2 * pi() * (row_number() over (order by order_date) - 1) / 365 as turn,
        if(month(order_date) <= 6, 1 + 0.06 * (month(order_date) - 1), 1.3 - 0.06 * (month(order_date) - 7)) as scale
    from calendar left join shop_orders using (order_date)
    group by order_date
),
curves as (
    select
        order_date,
        n_orders,
        (200 + 30 * sin(turn)) * scale as standard_demand,
        greatest(0, (3 + 4 * sin(turn) + 3 * sin(2 * turn + 182.5) + 30 * sin(turn)) * scale) as harmonic_demand
    from days
)
select
    *,
    standard_demand * sum(n_orders) over () / sum(standard_demand) over () as expected_orders,
    n_orders / expected_orders as ratio
from curves
