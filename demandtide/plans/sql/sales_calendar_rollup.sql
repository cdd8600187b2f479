-- Units, orders and clients per category at four calendar grains.
with sold as (
    select *
    from order_lines join shop_orders using (order_id)
    where quantity is not null and order_date is not null
),
periods as (
    select *, year(order_date)::int as year, quarter(order_date)::int as quarter, month(order_date)::int as month
    from sold left join products using (product_id)
)
select
    category,
    case grouping(year, quarter, month) when 0 then 'month' when 1 then 'quarter' when 3 then 'year' else 'all' end
        as grain,
    year,
    quarter,
    month,
    sum(quantity)::bigint as quantity,
    count(distinct order_id) as n_orders,
    count(distinct client_id) as n_clients
from periods
group by category, rollup (year, quarter, month)
