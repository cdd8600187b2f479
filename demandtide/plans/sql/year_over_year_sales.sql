-- Each product's months beside the same months a year before.
with sold as (
    select *
    from order_lines join shop_orders using (order_id)
    where quantity is not null and order_date is not null
),
monthly as (
    select product_id, date_trunc('month', order_date)::date as month, sum(quantity)::bigint as quantity
    from sold
    group by all
)
select
    this.product_id,
    strftime(this.month, '%Y-%m') as year_month,
    this.quantity,
    earlier.quantity as previous_quantity,
    if(earlier.quantity > 0, (this.quantity - earlier.quantity) / earlier.quantity, null) as growth
from monthly as this
left join monthly as earlier on earlier.product_id = this.product_id and earlier.month = this.month - interval 1 year
