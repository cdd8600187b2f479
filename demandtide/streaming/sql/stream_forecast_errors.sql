-- Errors and alerts per series, model and week.
with scores as (
    select *, prediction - actual as error
    from forecast_log
    where case_id is not null and actual is not null and isfinite(prediction)
)
select
    series_id,
    model_name,
    date_trunc('week', case_id)::date as week_start,
    count(*) as n,
    avg(abs(error)) as mae,
    sqrt(avg(error ^ 2)) as rmse,
    count(*) >= 4 and 10 * sum(abs(error)) > sum(abs(actual)) as alert
from scores
group by all
