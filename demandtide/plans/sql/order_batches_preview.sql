-- The ids, lines and units of each runnable request, found by laying out its orders.
with typed as (
    select distinct *, trim(sale_date, ' ') as text from day_requests
),
dated as (
    select
        *,
        case
            when regexp_full_match(text, '[0-9]{2}-[A-Za-z]{3}-[0-9]{2}')
                then try_strptime(text[:7] || if(text[8:] >= '50', '19', '20') || text[8:], '%d-%b-%Y')
            when regexp_full_match(text, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4}') and text[8:] <> '0000'
                then try_strptime(text, '%d-%b-%Y')
        end::date as order_date
    from typed
),
runnable as (
    select * from dated where order_date is not null and n_orders >= 0 and lines_per_order >= 0 and quantity >= 0
),
orders as (
    select
        request_id,
        (select coalesce(max(order_id), 0) from shop_orders) + 2 * row_number() over (order by request_id, nth) as id,
        least(lines_per_order, greatest((select count(*) from products) - nth::hugeint * lines_per_order, 0)) as lines
    from (select *, unnest(range(n_orders)) as nth from runnable)
)
select
    request_id,
    order_date,
    n_orders,
    min(id) as first_id,
    max(id) as last_id,
    coalesce(sum(lines), 0)::bigint as n_lines,
    coalesce(sum(lines * quantity), 0)::bigint as quantity,
    count(*) filter (lines = 0) as n_empty_orders
from runnable left join orders using (request_id)
group by all
