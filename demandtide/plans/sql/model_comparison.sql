-- The mean errors of the two models on their common days, and the winner.
with scores as (
    select *, prediction - actual as error
    from forecast_log
    where case_id is not null and actual is not null and isfinite(prediction)
),
days as (
    select series_id, case_id, model_name, avg(abs(error)) as error from scores group by all
)
select
    series_id,
    count(*) as n_days,
    avg(nightly.error) as nightly_mae,
    avg(notebook.error) as notebook_mae,
    case
        when abs(nightly_mae - notebook_mae) <= 1e-6 then 'tie'
        when nightly_mae < notebook_mae then 'nightly'
        else 'notebook'
    end as winner
from days as nightly join days as notebook using (series_id, case_id)
where nightly.model_name = 'nightly' and notebook.model_name = 'notebook'
group by series_id
