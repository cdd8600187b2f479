-- The number of rows that break each rule.
select 'order_lines' as table_name, 'repeated_key' as rule, count(*) - count(distinct (order_id, product_id)) as n_rows
from order_lines
union all
select 'order_lines', 'null_quantity', count(*) from order_lines where quantity is null
union all
select 'order_lines', 'unknown_order', count(*) from order_lines anti join shop_orders using (order_id)
union all
select 'order_lines', 'unknown_product', count(*) from order_lines anti join products using (product_id)
union all
select 'shop_orders', 'null_date', count(*) from shop_orders where order_date is null
union all
select 'shop_orders', 'unknown_client', count(client_id) from shop_orders anti join shop_clients using (client_id)
union all
select 'shop_orders', 'unknown_agent', count(agent_id) from shop_orders anti join sales_agents using (agent_id)
union all
select 'shop_orders', 'no_lines', count(*) from shop_orders anti join order_lines using (order_id)
union all
select 'model_settings', 'repeated_key', count(*) - count(distinct (set_name, setting_name)) from model_settings
union all
select 'model_settings', 'too_long', count(*)
from model_settings
where length(setting_name) > 30 or length(setting_value) > 4000
