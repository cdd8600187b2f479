-- Status and values of each line of the daily files.
with split as (
    select *, [trim(field, ' "') for field in string_split(line_text, ',')] as fields
    from export_lines
    where layout = 'daily' and line_no > 1
),
judged as (
    select
        *,
        case when regexp_full_match(fields[1], '[0-9]{2}-[A-Za-z]{3}-[0-9]{2}')
            then try_strptime(fields[1][:7] || if(fields[1][8:] >= '50', '19', '20') || fields[1][8:], '%d-%b-%Y')::date
        end as day,
        case
            when len(fields) <> 2 then 'bad_fields'
            when day is null then 'bad_date'
            when not regexp_full_match(fields[2], '(-?[0-9]{1,18})?') then 'bad_number'
            else 'ok'
        end as status
    from split
)
select
    file_id, line_no, outlet_id, status,
    if(status = 'ok', day, null) as order_date,
    if(status = 'ok', try_cast(fields[2] as bigint), null) as quantity
from judged
