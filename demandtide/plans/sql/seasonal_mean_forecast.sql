-- Each product's days, with the narrowest training mean there is for those from 2024 on.
with daily as (
    select product_id, order_date, sum(quantity)::bigint as quantity
    from order_lines join shop_orders using (order_id)
    where quantity is not null and order_date is not null
    group by all
),
days as (
    select *, month(order_date) as month, isodow(order_date) as weekday, year(order_date) >= 2024 as held_out
    from daily
),
by_cell as (
    select product_id, month, weekday, avg(quantity) as cell_mean from days where not held_out group by all
),
by_weekday as (
    select product_id, weekday, avg(quantity) as weekday_mean from days where not held_out group by all
),
by_product as (
    select product_id, avg(quantity) as product_mean from days where not held_out group by all
)
select
    product_id,
    order_date,
    quantity,
    if(held_out, coalesce(cell_mean, weekday_mean, product_mean), null) as prediction,
    case
        when not held_out then null
        when cell_mean is not null then 'month_weekday'
        when weekday_mean is not null then 'weekday'
        when product_mean is not null then 'product'
        else 'none'
    end as basis
from days
left join by_cell using (product_id, month, weekday)
left join by_weekday using (product_id, weekday)
left join by_product using (product_id)
