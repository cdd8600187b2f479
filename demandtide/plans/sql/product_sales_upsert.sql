-- Daily sales per product, and what the lines entered from 2024 on did to each row.
with sold as (
    select *
    from order_lines join shop_orders using (order_id)
    where quantity is not null and order_date is not null
),
loads as (
    select *, coalesce(line_ts >= timestamp '2024-01-01', false) as is_new from sold
)
select
    product_id,
    order_date,
    sum(quantity)::bigint as quantity,
    count(*) as n_lines,
    case when bool_and(is_new) then 'inserted' when bool_or(is_new) then 'updated' else 'kept' end as action
from loads
group by all
