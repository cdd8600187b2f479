-- The three days with the largest error per series and model.
with scores as (
    select *, prediction - actual as error
    from forecast_log
    where case_id is not null and actual is not null and isfinite(prediction)
),
days as (
    select *, abs(error) as abs_error
    from scores
    qualify row_number() over (
        partition by series_id, model_name, case_id order by abs_error desc, prediction, actual
    ) = 1
)
select
    series_id,
    model_name,
    row_number() over (partition by series_id, model_name order by abs_error desc, case_id)::int as position,
    case_id,
    actual,
    prediction,
    abs_error
from days
qualify position <= 3
