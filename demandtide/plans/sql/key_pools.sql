-- The position of each key within its pool.
with keys as (
    select 'client' as pool, client_id as key_id from shop_clients
    union all
    select 'agent', agent_id from sales_agents
    union all
    select 'product', product_id from products
)
select *, row_number() over (partition by pool order by key_id) as idx, count(*) over (partition by pool) as pool_size
from keys
