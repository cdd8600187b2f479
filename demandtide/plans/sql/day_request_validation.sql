-- The status and day of each request.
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
)
select
    request_id,
    case
        when coalesce(text, '') = '' then 'missing_date'
        when not regexp_full_match(text, '[0-9]{2}-[A-Za-z]{3}-([0-9]{2}|[0-9]{4})') then 'bad_format'
        when try_strptime(text[4:6], '%b') is null then 'invalid_month'
        when order_date is null then 'invalid_day'
        when least(coalesce(n_orders, -1), coalesce(lines_per_order, -1), coalesce(quantity, -1)) < 0
            then 'invalid_count'
        else 'ok'
    end as status,
    order_date
from dated
