-- The spread of the daily totals before 2024, per product and overall.
with sold as (
    select *
    from order_lines join shop_orders using (order_id)
    where quantity is not null and order_date is not null
),
daily as (
    select product_id, sum(quantity)::bigint as quantity
    from sold
    where order_date < date '2024-01-01'
    group by grouping sets ((product_id, order_date), (order_date))
)
select
    product_id,
    count(*) as n_days,
    avg(quantity) as mean_quantity,
    stddev_samp(quantity) as stddev_quantity,
    min(quantity) as min_quantity,
    max(quantity) as max_quantity
from daily
group by all
