-- Each category's sales in every seven days of entry time.
with periods as (
    select category, quantity, line_ts::date - unnest(range(7))::int as first_day
    from order_lines left join products using (product_id)
    where quantity is not null and line_ts is not null
)
select category, first_day, sum(quantity)::bigint as quantity, count(*) as n_lines
from periods
group by all
