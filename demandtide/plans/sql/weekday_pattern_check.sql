-- Each product's best and worst weekday, and its week's likeness to the sinusoid.
with sold as (
    select *
    from order_lines join shop_orders using (order_id)
    where quantity is not null and order_date is not null
),
sums as (
    select product_id, isodow(order_date) as weekday, sum(quantity) as total from sold group by all
),
slots as (
    select product_id, unnest(range(1, 8)) as weekday from (select distinct product_id from sold)
),
weeks as (
    select product_id, weekday, coalesce(total, 0) as total from slots left join sums using (product_id, weekday)
)
select
    product_id,
    first(weekday order by total desc, weekday)::int as peak_weekday,
    first(weekday order by total, weekday)::int as low_weekday,
    if(min(total) = max(total), null, corr(total, 1 + 0.3 * (1 - sin(2 * pi() * (weekday - 1) / 7)))) as correlation
from weeks
group by all
