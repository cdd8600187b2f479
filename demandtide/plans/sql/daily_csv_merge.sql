-- The newest readable value of each outlet's day.
with split as (
    select *, [trim(field, ' "') for field in string_split(line_text, ',')] as fields
    from export_lines
    where layout = 'daily' and line_no > 1
),
readable as (
    select
        *,
        case when regexp_full_match(fields[1], '[0-9]{2}-[A-Za-z]{3}-[0-9]{2}')
            then try_strptime(fields[1][:7] || if(fields[1][8:] >= '50', '19', '20') || fields[1][8:], '%d-%b-%Y')::date
        end as order_date,
        try_cast(fields[2] as bigint) as quantity
    from split
    where len(fields) = 2 and regexp_full_match(fields[2], '-?[0-9]{1,18}')
),
newest as (
    select *
    from readable
    where order_date is not null
    qualify row_number() over (
        partition by outlet_id, order_date order by exported_at desc, file_id desc, line_no desc
    ) = 1
)
select outlet_id, order_date, quantity, file_id, exported_at from newest
