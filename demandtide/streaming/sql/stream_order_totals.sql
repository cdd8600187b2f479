-- Each dated order's lines entered within its week, and its others.
with matched as (
    select *, coalesce(line_ts::date between order_date and order_date + 6, false) as timely
    from shop_orders left join order_lines using (order_id)
    where order_date is not null
)
select
    order_id,
    order_date,
    count(product_id) filter (timely) as n_timely,
    coalesce(sum(quantity) filter (timely), 0)::bigint as quantity,
    count(product_id) filter (not timely) as n_other
from matched
group by all
