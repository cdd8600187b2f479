-- The problem, or else the typed values, of each set of settings.
with settings as (
    select distinct set_name, setting_name as name, trim(setting_value, ' ') as value from model_settings
),
sets as (
    select
        set_name,
        case
            when bool_or(name not in (
                'ALGO_NAME', 'PREP_AUTO', 'booster', 'num_round', 'max_depth', 'eta', 'objective', 'base_score',
                'eval_metric', 'subsample', 'min_child_weight', 'gamma', 'alpha', 'lambda', 'max_delta_step',
                'max_leaves', 'num_parallel_tree', 'scale_pos_weight', 'tree_method'
            )) then 'unknown_name'
            when count(*) > count(distinct name) then 'conflict'
            when bool_or(
                name in ('num_round', 'max_depth')
                and not (regexp_full_match(value, '[0-9]{1,9}') and try_cast(value as bigint) >= 1)
            ) or bool_or(
                name = 'eta' and not (
                    regexp_full_match(value, '[0-9]+[.]?[0-9]*|[.][0-9]+')
                    and try_cast(value as double) > 0 and try_cast(value as double) <= 1
                )
            ) then 'bad_value'
        end as problem,
        max(value) filter (name = 'num_round') as rounds,
        max(value) filter (name = 'max_depth') as depth,
        max(value) filter (name = 'eta') as rate
    from settings
    group by all
)
select
    set_name,
    problem,
    if(problem is null, coalesce(try_cast(rounds as int), 10), null) as num_round,
    if(problem is null, coalesce(try_cast(depth as int), 6), null) as max_depth,
    if(problem is null, coalesce(try_cast(rate as double), 0.3), null) as eta
from sets
