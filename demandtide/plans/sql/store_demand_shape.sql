-- The standard demand curve fitted to each store's orders per day.
with counts as (
    select store_id, order_date, count(*) as n_orders
    from shop_orders join sales_agents using (agent_id)
    where store_id is not null and order_date is not null
    group by all
),
calendar as (
    select store_id, unnest(generate_series(min(order_date), max(order_date), interval 1 day))::date as order_date
    from counts
    group by store_id
),
days as (
    select
        store_id,
        coalesce(n_orders, 0) / (1.33 - 0.06 * abs(month(order_date) - 6.5)) as level,
        sin(2 * pi() * (order_date - date '2020-01-01') / 365) as wave
    from calendar left join counts using (store_id, order_date)
),
fits as (
    select
        store_id,
        count(*) as n_days,
        regr_intercept(level, wave) as base_level,
        regr_slope(level, wave) as yearly_amplitude
    from days
    group by all
    having n_days >= 365
)
select fits.*, sqrt(sum((level - base_level - yearly_amplitude * wave) ^ 2) / (count(*) - 2)) as noise
from fits join days using (store_id)
group by all
