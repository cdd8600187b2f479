-- The training and test days as known at three times: with the lines entered before 2024, before July, and all.
with stages (stage, known_by) as (
    values ('created', timestamp '2024-01-01'), ('refreshed', timestamp '2024-07-01'), ('recreated', null)
)
select
    stage,
    order_date,
    if(order_date < date '2024-01-01', 'train', 'test') as split,
    sum(quantity)::bigint as quantity,
    (dayofweek(order_date) + 1)::int as weekday,
    quarter(order_date)::int as quarter,
    month(order_date)::int as month,
    year(order_date)::int as year
from order_lines
join shop_orders using (order_id)
join stages on coalesce(line_ts < known_by, true)
where quantity is not null and order_date is not null
group by stage, order_date
