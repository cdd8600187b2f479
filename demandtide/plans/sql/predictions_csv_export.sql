-- The logged rows that a two-digit year can hold; the export must not change them.
select series_id, model_name, case_id, actual, prediction
from forecast_log
where case_id is null or year(case_id) between 1950 and 2049
