-- Status and values of each line of the weekday-report files.
with split as (
    select *, [trim(field, ' "') for field in string_split(line_text, ',')] as fields
    from export_lines
    where layout = 'pivot' and line_no > 1
),
judged as (
    select
        *,
        case
            when len(fields) <> 8 then 'bad_fields'
            when not regexp_full_match(fields[1], '[0-9]{4}-(0[1-9]|1[0-2])') then 'bad_date'
            when not list_bool_and([regexp_full_match(cell, '(-?[0-9]{1,18}([.][0-9]+)?)?') for cell in fields[2:]])
                then 'bad_number'
            else 'ok'
        end as status
    from split
)
select
    file_id, line_no, outlet_id, status,
    if(status = 'ok', fields[1], null) as year_month,
    if(status = 'ok', try_cast(fields[2] as double), null) as mon,
    if(status = 'ok', try_cast(fields[3] as double), null) as tue,
    if(status = 'ok', try_cast(fields[4] as double), null) as wed,
    if(status = 'ok', try_cast(fields[5] as double), null) as thu,
    if(status = 'ok', try_cast(fields[6] as double), null) as fri,
    if(status = 'ok', try_cast(fields[7] as double), null) as sat,
    if(status = 'ok', try_cast(fields[8] as double), null) as sun
from judged
