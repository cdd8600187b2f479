-- Each product's gap-free series, with its trailing week and the value 52 weeks before.
with daily as (
    select product_id, order_date, sum(quantity)::bigint as quantity
    from order_lines join shop_orders using (order_id)
    where quantity is not null and order_date is not null
    group by all
),
calendar as (
    select product_id, unnest(generate_series(min(order_date), max(order_date), interval 1 day))::date as order_date
    from daily
    group by product_id
),
gapless as (
    select product_id, order_date, coalesce(quantity, 0) as quantity, quantity is null as filled
    from calendar left join daily using (product_id, order_date)
)
select
    *,
    if(row_number() over days >= 7, avg(quantity) over (days rows 6 preceding), null) as mean_7d,
    lag(quantity, 364) over days as year_ago
from gapless
window days as (partition by product_id order by order_date)
