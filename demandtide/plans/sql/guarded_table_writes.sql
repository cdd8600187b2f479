-- The outcome of four writes to each of three tables, from the counts of each source's rows per key.
with judged as (
    select 'order_lines' as table_name, [order_id::text, product_id::text] as key,
           quantity is null as has_null, false as too_long
    from order_lines
    union all
    select 'model_settings', [set_name, setting_name], setting_name is null or setting_value is null,
           coalesce(length(setting_name) > 30 or length(setting_value) > 4000, false)
    from model_settings
    union all
    select 'products', [product_id::text], false, coalesce(length(description) > 4000, false)
    from products
),
keys as (
    select table_name, key, count(*) as n_rows, count_if(has_null) as n_null, count_if(too_long) as n_too_long,
           count_if(not has_null and not too_long) as n_sound
    from judged
    group by all
),
sources as (
    select
        table_name,
        coalesce(sum(n_rows), 0)::bigint as n_rows,
        coalesce(sum(n_null), 0)::bigint as n_null,
        coalesce(sum(n_too_long), 0)::bigint as n_too_long,
        count(key) as n_keys,
        count(*) filter (n_sound = 1) as n_single,
        count(*) filter (n_sound > 1) as n_contested
    from (values ('order_lines'), ('model_settings'), ('products')) as names (table_name)
    left join keys using (table_name)
    group by all
),
writes (table_name, write_no, n_offered, n_null, n_too_long, n_repeated, n_stored) as (
    select table_name, 1, n_single, 0, 0, 0, n_single from sources
    union all
    select table_name, 2, n_contested, 0, 0, 0, n_single + n_contested from sources
    union all
    select table_name, 3, n_rows, n_null, n_too_long, n_rows - n_keys, n_single + n_contested from sources
    union all
    select table_name, 4, n_contested, 0, 0, n_contested, n_single + n_contested from sources
)
select * exclude (n_stored), n_null + n_too_long + n_repeated = 0 as accepted, n_stored from writes
