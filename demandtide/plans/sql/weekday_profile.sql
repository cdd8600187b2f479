-- Weighted and plain mean daily sales per store, month and weekday.
with orders as (
    select * from shop_orders join sales_agents using (agent_id) where store_id is not null and order_date is not null
),
daily as (
    select store_id, order_date, sum(quantity) as quantity
    from order_lines join orders using (order_id)
    where quantity is not null
    group by all
),
weights as (
    select store_id, order_date, count(*) as weight from orders group by all
),
sums as (
    select
        store_id,
        strftime(order_date, '%Y-%m') as year_month,
        isodow(order_date)::int as weekday,
        count(*) as n_days,
        sum(weight)::bigint as n_orders,
        sum(quantity * weight) as weighted,
        sum(quantity) as plain
    from daily join weights using (store_id, order_date)
    group by all
)
select
    * exclude (weighted, plain),
    (sign(weighted) * ((200 * abs(weighted) + n_orders) // (2 * n_orders)))::double / 100 as weighted_avg,
    (sign(plain) * ((200 * abs(plain) + n_days) // (2 * n_days)))::double / 100 as plain_avg
from sums
