-- The distinct lines per day of entry.
select
    line_ts::date as entry_date,
    count(*) as n_lines,
    count(distinct order_id) as n_orders,
    sum(quantity)::bigint as quantity
from (select distinct * from order_lines)
group by all
