-- The lines of the exported daily series.
with daily as (
    select order_date, sum(quantity)::bigint as quantity
    from order_lines join shop_orders using (order_id)
    where quantity is not null and order_date is not null
    group by all
)
select 1 as line_no, '"DATA_ACHIZITIE","CANTITATE"' as line_text
union all
select (row_number() over (order by order_date) + 1)::int, upper(strftime(order_date, '%d-%b-%y')) || ',' || quantity
from daily
