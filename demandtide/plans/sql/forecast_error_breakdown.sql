-- Errors per model by month and weekday, with both margins.
with scores as (
    select *, prediction - actual as error
    from forecast_log
    where case_id is not null and actual is not null and isfinite(prediction)
),
dated as (
    select *, month(case_id)::int as month, isodow(case_id)::int as weekday from scores
)
select
    model_name,
    month,
    weekday,
    count(*) as n,
    avg(error) as bias,
    avg(abs(error)) as mae,
    sqrt(avg(error ^ 2)) as rmse,
    sum(abs(error)) / nullif(sum(abs(actual)), 0) as wape
from dated
group by model_name, cube (month, weekday)
