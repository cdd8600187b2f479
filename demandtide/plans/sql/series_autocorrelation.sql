-- The autocorrelation of each product's gap-free series at four lags.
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
),
centred as (
    select product_id, order_date, quantity - avg(quantity) over (partition by product_id) as deviation from gapless
),
lagged as (
    select *, unnest([1, 7, 182, 364]) as lag_days from centred
)
select
    this.product_id,
    lag_days,
    count(earlier.deviation) as n_pairs,
    sum(this.deviation * earlier.deviation) / nullif(sum(this.deviation ^ 2), 0) as autocorrelation
from lagged as this
left join centred as earlier
    on earlier.product_id = this.product_id and earlier.order_date = this.order_date - lag_days
group by all
