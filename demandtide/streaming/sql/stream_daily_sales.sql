-- Units and lines per store and day, once all lines have arrived.
with sold as (
    select *
    from order_lines join shop_orders using (order_id)
    where quantity is not null and order_date is not null
)
select store_id, order_date, sum(quantity)::bigint as quantity, count(*) as n_lines
from sold left join sales_agents using (agent_id)
group by all
