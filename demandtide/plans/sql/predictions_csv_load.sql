-- Status and values of each line of the prediction files, read by each file's header.
with split as (
    select *, [trim(field, ' "') for field in string_split(line_text, ',')] as fields
    from export_lines
    where layout = 'predictions' and line_no > 1
),
headers as (
    select
        file_id,
        [upper(trim(name, ' "')) for name in string_split(regexp_replace(line_text, '^\x{FEFF}', ''), ',')] as names
    from export_lines
    where line_no = 1
),
named as (
    select
        *,
        fields[list_position(names, 'CASE_ID')] as day_text,
        fields[list_position(names, 'ACTUAL')] as actual_text,
        fields[list_position(names, 'PREDICTION')] as prediction_text
    from split left join headers using (file_id)
),
judged as (
    select
        *,
        case when regexp_full_match(day_text, '[0-9]{2}-[A-Za-z]{3}-[0-9]{2}')
            then try_strptime(day_text[:7] || if(day_text[8:] >= '50', '19', '20') || day_text[8:], '%d-%b-%Y')::date
        end as day,
        case
            when list_sort(names) is distinct from ['ACTUAL', 'CASE_ID', 'PREDICTION'] then 'bad_header'
            when len(fields) <> 3 then 'bad_fields'
            when day is null then 'bad_date'
            when not regexp_full_match(actual_text, '(-?[0-9]{1,18})?') then 'bad_number'
            when not regexp_full_match(prediction_text, '(-?[0-9]{1,18}([.][0-9]+)?)?') then 'bad_number'
            else 'ok'
        end as status
    from named
)
select
    file_id, line_no, outlet_id, status,
    if(status = 'ok', day, null) as case_id,
    if(status = 'ok', try_cast(actual_text as bigint), null) as actual,
    if(status = 'ok', try_cast(prediction_text as double), null) as prediction
from judged
