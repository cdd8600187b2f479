-- Days above five times the median of the seven selling days on either side.
with daily as (
    select product_id, order_date, sum(quantity)::bigint as quantity
    from order_lines join shop_orders using (order_id)
    where quantity is not null and order_date is not null
    group by all
),
compared as (
    select *, count(*) over around as n_neighbours, median(quantity::double) over around as neighbour_median
    from daily
    window around as (
        partition by product_id order by order_date rows between 7 preceding and 7 following exclude current row
    )
)
select product_id, order_date, quantity, neighbour_median, quantity / neighbour_median as ratio
from compared
where n_neighbours >= 7 and neighbour_median > 0 and quantity > 5 * neighbour_median
