-- Errors and both kinds of R² per series and model.
with scores as (
    select *, prediction - actual as error
    from forecast_log
    where case_id is not null and actual is not null and isfinite(prediction)
)
select
    series_id,
    model_name,
    count(*) as n,
    avg(abs(error)) as mae,
    sqrt(avg(error ^ 2)) as rmse,
    if(count(distinct actual) = 1, null, 1 - sum(error ^ 2) / (count(*) * var_pop(actual))) as r2,
    case
        when count(distinct prediction) = 1 then null
        when count(distinct actual) = 1 then 1
        else corr(actual, prediction) ^ 2
    end as regr_r2
from scores
group by all
