-- Each case's features, with the labelled cases' means in place of missing ones.
with cells as (
    select
        case_id,
        target,
        unnest(range(10)) as feature,
        unnest([col_01, col_02, col_03, col_04, col_05, col_06, col_07, col_08, col_09, col_10]) as value
    from labelled_cases
),
means as (
    select feature, coalesce(avg(value) filter (isfinite(value) and target is not null), 0) as mean
    from cells
    group by all
)
select
    case_id,
    list(if(isfinite(value), value, mean) order by feature) as features,
    sum(if(isfinite(value), 0, 1))::int as n_filled,
    target
from cells join means using (feature)
group by all
