-- Each product's days with their calendar features and their side of the split.
with daily as (
    select product_id, order_date, sum(quantity)::bigint as quantity
    from order_lines join shop_orders using (order_id)
    where quantity is not null and order_date is not null
    group by all
)
select
    *,
    dayofweek(order_date)::int + 1 as weekday,
    quarter(order_date)::int as quarter,
    month(order_date)::int as month,
    year(order_date)::int as year,
    if(order_date < date '2024-01-01', 'train', 'test') as split
from daily
