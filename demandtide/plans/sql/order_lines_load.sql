-- Raw lines per outcome of the load and month of their order.
with checked as (
    select
        order_lines.*,
        order_date,
        case
            when shop_orders.order_id is null then 'unknown_order'
            when product_id not in (select product_id from products) then 'unknown_product'
            when quantity is null then 'no_quantity'
        end as fault
    from order_lines left join shop_orders on order_lines.order_id = shop_orders.order_id
),
ranked as (
    select
        *,
        row_number() over (partition by order_id, product_id, fault order by line_ts nulls last, quantity) as place
    from checked
)
select
    coalesce(fault, if(place = 1, 'loaded', 'repeated_key')) as outcome,
    strftime(order_date, '%Y-%m') as year_month,
    count(*) as n_lines,
    sum(quantity)::bigint as quantity
from ranked
group by all
