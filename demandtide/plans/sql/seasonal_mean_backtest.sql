-- The errors of predicting each product's years from the means of its earlier ones.
with daily as (
    select product_id, order_date, sum(quantity)::bigint as quantity
    from order_lines join shop_orders using (order_id)
    where quantity is not null and order_date is not null
    group by all
),
days as (
    select *, year(order_date)::int as year, month(order_date) as month, isodow(order_date) as weekday from daily
),
training as (
    select days.* replace (scored.year as year)
    from days
    join (select distinct product_id, year from days) as scored
        on days.product_id = scored.product_id and days.year < scored.year
),
by_cell as (
    select product_id, year, month, weekday, avg(quantity) as cell_mean from training group by all
),
overall as (
    select product_id, year, avg(quantity) as overall_mean, count(*) as n_train from training group by all
),
errors as (
    select product_id, year, n_train, coalesce(cell_mean, overall_mean) - quantity as error
    from days
    join overall using (product_id, year)
    left join by_cell using (product_id, year, month, weekday)
)
select
    product_id,
    year,
    n_train,
    count(*) as n_test,
    avg(abs(error)) as mae,
    sqrt(avg(error ^ 2)) as rmse,
    avg(error) as bias
from errors
group by all
