"""Tests for demand plans, synthetic sales history and order batches generated from requests."""

from collections import Counter
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from demandtide.catalog import get_sql_statements
from demandtide.functions.draws import RandomSampler
from demandtide.operators import batches, demand
from demandtide.operators.demand import DemandShape
from demandtide.operators.pools import KeyPool
from demandtide.operators.requests import validate_requests
from demandtide.plans import history, requests
from demandtide.sources.inputs import Inputs
from demandtide.sources.tables import AppendTable
from demandtide.sources.warehouse import Warehouse
from tests.support import (
    SimulatedStop,
    frame,
    write_input_file,
    query,
    sql_conf,
    inject_failure_once,
    to_sorted_tuples,
    write_tables,
)


def compute_seasonal_components(dates):
    """Return the noise-free annual phase (relative to the earliest date), month scale and weekday scale."""
    phase = 2 * np.pi * (dates - dates.min()).dt.days / 365
    month = dates.dt.month
    month_scale = np.where(month <= 6, 1 + 0.06 * (month - 1), 1.3 - 0.06 * (month - 7))
    return phase, month_scale, 1 + 0.3 * (1 - np.sin(2 * np.pi * dates.dt.weekday / 7))


def assert_entered_same_morning(lines):
    timestamps = lines.line_ts.dt
    assert (timestamps.normalize() == lines.order_date).all() and (
        timestamps.microsecond == 0
    ).all()
    assert set(timestamps.hour) == set(range(1, 12))
    assert set(timestamps.minute) == set(timestamps.second) == set(range(1, 60))


def load_runnable_requests(data_dir):
    validation_sql = get_sql_statements()["day_request_validation"]
    sql = f"select distinct * from day_requests join ({validation_sql}) using (request_id) where status = 'ok'"
    return frame(query(data_dir, sql)).sort_values("request_id").set_index("request_id")


def keys(data_dir, table):
    return set(query(data_dir, f"from {table}").column(0).to_pylist())


@pytest.fixture
def five_products_dir(tmp_path):
    return write_tables(
        tmp_path / "input",
        shop_orders=[(100, None, None, None)],
        products=[(product_id, None, None) for product_id in range(5)],
        shop_clients=[(1,), (2,)],
        sales_agents=[(9, None)],
        day_requests=[
            (1, "01-JAN-20", 4, 2, 7),
            (2, "02-JAN-20", 0, 2, 7),
            (3, "31-FEB-20", 9, 2, 7),
        ],
    )


def test_history_follows_demand_curves(spark, small_dir, output_dir):
    daily = frame(
        history.sales_history_rebuild(spark, small_dir, output_dir)
    ).sort_values("order_date")
    assert list(daily.order_date) == list(pd.date_range("2020-01-01", "2024-12-31"))
    phase, month_scale, weekday_scale = compute_seasonal_components(daily.order_date)
    order_noise = (daily.n_orders / month_scale - 200 - 30 * np.sin(phase)) / 0.85
    quantity_noise = (
        daily.line_quantity / weekday_scale - 20 - 2 * np.cos(phase)
    ) / 0.5
    for noise in (order_noise, quantity_noise):
        assert (
            noise.abs().max() <= 6
            and 0.9 <= noise.std() <= 1.2
            and abs(noise.mean()) < 0.1
        )
    assert abs(order_noise.corr(quantity_noise)) < 0.1
    assert list(daily.last_id) == list(1_000_000_000 + 2 * daily.n_orders.cumsum())
    assert list(daily.first_id) == [1_000_000_002, *(daily.last_id[:-1] + 2)]
    assert (daily.n_lines == 25).all() and (
        daily.quantity == 25 * daily.line_quantity
    ).all()

    orders, lines = map(frame, Inputs(spark, output_dir).sales())
    assert orders.order_id.is_unique
    assert set(orders.client_id) == keys(small_dir, "shop_clients")
    assert set(orders.agent_id) == keys(small_dir, "sales_agents")
    lines = lines.merge(orders, "left")
    assert set(lines.product_id) == keys(small_dir, "products")
    assert not lines.duplicated(["order_date", "product_id"]).any()
    assert_entered_same_morning(lines)


def test_history_overwrites_existing_rows_and_is_deterministic_per_seed(
    spark, small_dir, output_dir
):
    def rebuild(**options):
        shape = DemandShape(base_level=3, yearly_amplitude=1, lines_base=2)
        history.sales_history_rebuild(
            spark, small_dir, output_dir, first_year=2024, shape=shape, **options
        )
        return [to_sorted_tuples(df) for df in Inputs(spark, output_dir).sales()]

    first_run = rebuild(seed=5)
    assert rebuild(seed=6) != first_run
    with sql_conf(
        spark,
        {"spark.sql.shuffle.partitions": 3, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        assert rebuild(seed=5) == first_run


def test_negative_demand_generates_no_orders_and_allocates_no_ids(spark, small_dir):
    result_df = history.sales_history_rebuild(
        spark, small_dir, first_year=2023, start_id=0, curve="two_harmonic"
    )
    daily = frame(result_df).sort_values("order_date")
    assert 300 < len(daily) < 450 and list(daily.last_id) == list(
        2 * daily.n_orders.cumsum()
    )
    assert history.sales_history_rebuild(
        spark, small_dir, shape=DemandShape(base_level=-500)
    ).isEmpty()


def test_day_index_counts_leap_days(spark):
    spine = dict(demand.build_date_spine(spark, range(2020, 2025)).collect())
    assert [
        spine[day] for day in (date(2020, 2, 29), date(2021, 1, 1), date(2024, 1, 1))
    ] == [59, 366, 1461]
    assert len(spine) == 1827


@pytest.mark.parametrize(
    ("tables", "n_stores", "years"),
    [("small_dir", 12, "2020-2024"), ("odd_dir", 4, "2018-2025")],
)
def test_demand_plan_has_independent_noise_per_store(
    spark, request, tables, n_stores, years
):
    plan = frame(history.store_demand_plan(spark, request.getfixturevalue(tables)))
    calendar = pd.date_range(f"{years[:4]}-01-01", f"{years[5:]}-12-31")
    assert (
        Counter(plan.order_date) == dict.fromkeys(calendar, n_stores)
        and plan.store_id.nunique() == n_stores
    )
    phase, month_scale, weekday_scale = compute_seasonal_components(plan.order_date)
    expected = np.column_stack(
        [phase * 365 / 2 / np.pi, month_scale, 30 * np.sin(phase), weekday_scale]
    )
    assert np.allclose(
        plan[["day_index", "month_scale", "annual_wave", "weekday_scale"]],
        expected,
        0,
        1e-9,
    )
    assert (
        plan.n_orders == np.floor(plan.demand + 0.5)
    ).all() and plan.demand.is_unique
    for noise in (
        (plan.demand / month_scale - 200 - plan.annual_wave) / 0.85,
        plan.lines_per_order / weekday_scale - 37 - np.sin(phase),
    ):
        assert (
            abs(noise.mean()) < 0.05
            and abs(noise.std() - 1) < 0.06
            and noise.abs().max() < 7
        )


def test_demand_plan_is_empty_without_dated_orders(spark, five_products_dir):
    assert history.store_demand_plan(spark, five_products_dir).isEmpty()


@pytest.mark.parametrize(
    ("refill", "expected"),
    [(False, {102: 2, 104: 2, 106: 1}), (True, {102: 2, 104: 2, 106: 2, 108: 2})],
)
def test_orders_exhaust_product_pool_unless_refill_is_enabled(spark, refill, expected):
    schema = "order_date date, n_orders long, lines_per_order long, quantity long"
    batch_df = spark.createDataFrame([(date(2020, 1, 1), 4, 2, 7)], schema)
    id_ranges_df, last_id = batches.assign_id_ranges(
        batch_df, "order_date", after_id=100
    )
    product_pool = KeyPool.of(spark.range(5).toDF("product_id"), "product_id")
    lines = frame(
        batches.expand_lines(
            id_ranges_df, "order_date", product_pool, seed=1, refill=refill
        )
    )
    assert Counter(lines.order_id) == expected and last_id == 108


@pytest.mark.parametrize("size", [1, 2, 3, 7, 64, 1009])
def test_sampling_without_replacement_covers_entire_pool(spark, size):
    pool = KeyPool.of(
        spark.range(size).selectExpr("concat('key ', id) as name"), "name"
    )
    positions_df = spark.range(3 * size).selectExpr(
        f"id div {size} as deck", f"id % {size} as turn"
    )
    sampled = frame(pool.deal(positions_df, RandomSampler(0, "deck"), F.col("turn")))
    assert (sampled.groupby("deck").name.nunique() == size).all()


@pytest.mark.parametrize("size", [3, 5, 12])
def test_ordered_key_pairs_are_sampled_uniformly(spark, size):
    pool = KeyPool.of(spark.range(size).toDF("key"), "key")
    positions_df = spark.range(100_000).selectExpr("id div 2 as deck", "id % 2 as turn")
    sampled = frame(pool.deal(positions_df, RandomSampler(0, "deck"), F.col("turn")))
    counts = sampled.pivot(index="deck", columns="turn", values="key").value_counts()
    n_pairs = size * (size - 1)
    chi_squared = ((counts - counts.mean()) ** 2 / counts.mean()).sum()
    assert len(counts) == n_pairs and chi_squared < n_pairs + 5 * np.sqrt(2 * n_pairs)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_orders_are_generated_in_request_id_order(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    product_ids = keys(data_dir, "products")
    last_id = max(keys(data_dir, "shop_orders"))
    expected = []
    for day_request in load_runnable_requests(data_dir).itertuples():
        n_remaining = len(product_ids)
        for _ in range(day_request.n_orders):
            n_lines = min(n_remaining, day_request.lines_per_order)
            n_remaining = n_remaining - n_lines
            last_id = last_id + 2
            expected.append(
                (
                    last_id,
                    day_request.Index,
                    day_request.order_date,
                    n_lines,
                    n_lines * day_request.quantity,
                )
            )

    orders = frame(requests.order_batches_append(spark, data_dir)).sort_values(
        "order_id"
    )
    actual = orders[["order_id", "request_id", "order_date", "n_lines", "quantity"]]
    assert list(actual.itertuples(index=False)) == expected
    assert set(orders.client_id) <= keys(data_dir, "shop_clients")
    assert set(orders.agent_id) <= keys(data_dir, "sales_agents")
    assert all(list(basket) == sorted(basket) for basket in orders.product_ids)
    for _, request_orders in orders.groupby("request_id"):
        sampled_ids = np.concatenate(list(request_orders.product_ids))
        assert len(set(sampled_ids) & product_ids) == request_orders.n_lines.sum()


def test_append_is_idempotent_and_continues_order_id_sequence(
    spark, five_products_dir, output_dir
):
    first_run = to_sorted_tuples(
        requests.order_batches_append(spark, five_products_dir, output_dir)
    )
    assert [(row[0], row[5], row[6]) for row in first_run] == [
        (102, 2, 14),
        (104, 2, 14),
        (106, 1, 7),
        (108, 0, 0),
    ]
    assert (
        to_sorted_tuples(
            requests.order_batches_append(spark, five_products_dir, output_dir)
        )
        == first_run
    )

    write_input_file(
        five_products_dir,
        "day_requests",
        [(0, "03-JAN-2020", 1, 1, 1), (1, "01-JAN-20", 4, 2, 7)],
    )
    inputs = Inputs(spark, five_products_dir)
    warehouse = Warehouse(spark, output_dir)
    validated_df = validate_requests(inputs.read("day_requests"))
    appended = requests.append_requests(
        warehouse, validated_df, history.read_pools(inputs), 100, seed=1
    )
    assert appended.last_id == 110 and appended.lines.count() == 6
    assert to_sorted_tuples(appended.orders.select("order_id", "request_id"))[-2:] == [
        (108, 1),
        (110, 0),
    ]
    skipped_df = (
        warehouse.table("skipped_requests").read().select("request_id", "status")
    )
    assert to_sorted_tuples(skipped_df) == [(3, "invalid_day")]


def test_retry_after_failed_ledger_write_creates_no_duplicates(
    spark, five_products_dir, output_dir, monkeypatch
):
    inject_failure_once(
        monkeypatch,
        AppendTable,
        "append",
        lambda table, *_: table.path.endswith("served_requests"),
    )
    with pytest.raises(SimulatedStop):
        requests.order_batches_append(spark, five_products_dir, output_dir)
    assert list(Path(output_dir, "requested_orders").rglob("*.parquet"))
    write_input_file(five_products_dir, "day_requests", [(0, "03-JAN-20", 2, 1, 1)])
    resumed_df = requests.order_batches_append(spark, five_products_dir, output_dir)
    assert to_sorted_tuples(resumed_df) == to_sorted_tuples(
        requests.order_batches_append(spark, five_products_dir)
    )


def test_order_generation_handles_empty_pools(spark, tmp_path):
    data_dir = write_tables(tmp_path, day_requests=[(1, "01-JAN-20", 1, 3, 1)])
    assert to_sorted_tuples(requests.order_batches_append(spark, data_dir)) == [
        (2, 1, date(2020, 1, 1), None, None, 0, 0, [])
    ]
    assert requests.order_batches_full_pool(spark, data_dir).isEmpty()


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_full_pool_assigns_distinct_products_within_each_order(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    product_ids = keys(data_dir, "products")
    expected = [
        (
            day_request.Index,
            order_no + 1,
            slot + 1,
            day_request.order_date,
            day_request.quantity,
        )
        for day_request in load_runnable_requests(data_dir).itertuples()
        for order_no in range(day_request.n_orders)
        for slot in range(min(day_request.lines_per_order, len(product_ids)))
    ]
    lines = frame(requests.order_batches_full_pool(spark, data_dir))
    assert (
        sorted(lines.drop(columns=["product_id", "line_ts"]).itertuples(index=False))
        == expected
    )
    assert not lines.duplicated(["request_id", "order_no", "product_id"]).any()
    assert set(lines.product_id) == product_ids


def test_full_pool_sampling_is_uniform_and_deterministic(spark, sample_dir):
    result_df = requests.order_batches_full_pool(spark, sample_dir)
    lines = frame(result_df)
    counts = lines.product_id.value_counts()
    assert counts.std() < 1.2 * np.sqrt(counts.mean())
    assert_entered_same_morning(lines)
    with sql_conf(spark, {"spark.sql.shuffle.partitions": 5}):
        assert to_sorted_tuples(
            requests.order_batches_full_pool(spark, sample_dir)
        ) == to_sorted_tuples(result_df)
