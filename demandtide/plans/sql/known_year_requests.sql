-- Orders, kept requests and rejected requests per year.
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
requested as (
    select year(order_date) as year, count(*) as n_requests from dated where order_date is not null group by all
),
existing as (
    select year(order_date) as year, count(*) as n_orders from shop_orders where order_date is not null group by all
)
select
    year::int as year,
    coalesce(n_orders, 0) as n_existing_orders,
    if(n_orders is null, 0, coalesce(n_requests, 0)) as n_kept,
    if(n_orders is null, n_requests, 0) as n_rejected
from requested full join existing using (year)
