-- The cells of each outlet's newest report lines, with the outlet's range.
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
),
newest as (
    select *
    from judged
    where status = 'ok'
    qualify row_number() over (
        partition by outlet_id, fields[1] order by exported_at desc, file_id desc, line_no desc
    ) = 1
),
points as (
    select
        outlet_id,
        fields[1] as year_month,
        unnest(range(1, 8))::int as weekday,
        try_cast(unnest(fields[2:]) as double) as avg_quantity
    from newest
)
select *, min(avg_quantity) over outlet as lo, max(avg_quantity) over outlet as hi
from points
window outlet as (partition by outlet_id)
