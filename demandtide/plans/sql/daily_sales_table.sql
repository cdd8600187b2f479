-- Units per purchase day, over all lines of known orders.
select order_date, sum(quantity)::bigint as quantity
from order_lines join shop_orders using (order_id)
group by all
