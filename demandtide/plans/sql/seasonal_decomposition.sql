-- Trend, seasonality and residual of each product's monthly sales.
with sold as (
    select *
    from order_lines join shop_orders using (order_id)
    where quantity is not null and order_date is not null
),
monthly as (
    select product_id, date_trunc('month', order_date)::date as month, sum(quantity)::bigint as quantity
    from sold
    group by all
),
calendar as (
    select product_id, unnest(generate_series(min(month), max(month), interval 1 month))::date as month
    from monthly
    group by product_id
    having date_diff('month', min(month), max(month)) + 1 >= 24
),
gapless as (
    select product_id, month, coalesce(quantity, 0) as quantity
    from calendar left join monthly using (product_id, month)
),
trended as (
    select
        *,
        (
            sum(quantity) over (months rows between 5 preceding and 5 following)
            + (lag(quantity, 6) over months + lead(quantity, 6) over months) / 2
        ) / 12 as trend
    from gapless
    window months as (partition by product_id order by month)
),
effects as (
    select product_id, month(month) as calendar_month, avg(quantity - trend) as effect from trended group by all
),
seasons as (
    select *, effect - avg(effect) over (partition by product_id) as seasonal from effects
)
select
    trended.product_id,
    strftime(month, '%Y-%m') as year_month,
    quantity,
    trend,
    seasonal,
    quantity - trend - seasonal as residual
from trended join seasons on trended.product_id = seasons.product_id and month(month) = calendar_month
