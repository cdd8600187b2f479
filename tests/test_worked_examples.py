"""Run jobs on small synthetic inputs and compare the output with hand-calculated results."""

import math
from datetime import date, datetime, timedelta

import pytest

from demandtide.catalog import get_jobs
from tests.support import assert_same_rows, build_sales_tables, write_tables

MONDAY = date(2024, 1, 1)


def day(offset):
    return MONDAY + timedelta(days=offset)


def export(file_id, layout, *lines):
    return [
        (file_id, line_no, 9, layout, datetime(2024, 1, 1), text)
        for line_no, text in enumerate(lines, 1)
    ]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: get_jobs()[job_name](
        spark, write_tables(tmp_path, **tables)
    )


def test_cyclical_features(run):
    # A Monday in March, a Wednesday that is day 0 of the annual cycle, and the date 365 days later.
    result_df = run(
        "cyclical_features",
        **build_sales_tables(
            (1, date(2020, 3, 2), 4),
            (1, date(2020, 1, 1), 5),
            (1, date(2020, 12, 31), 6),
        )
    )
    assert_same_rows(
        result_df.drop("product_id", "order_date"),
        [
            (4, 0.0, 1.0, 1.0, 0.0, 0.867456, 0.497513),
            (5, 0.974928, -0.222521, 0.5, 0.866025, 0.0, 1.0),
            (6, 0.433884, -0.900969, 0.0, 1.0, 0.0, 1.0),
        ],
        tolerance=1e-6,
    )


def test_spike_requires_seven_neighbours_and_more_than_five_times_their_median(run):
    series = {
        1: [11, *[2] * 7],
        2: [11, *[2] * 6],
        3: [10, *[2] * 7],
        4: [9, *[0] * 7],
        5: [1, 1, 1, 1, 8, 2, 2, 2, 2],
    }
    totals = [
        (product, day(30 * n), units)
        for product, values in series.items()
        for n, units in enumerate(values)
    ]
    assert_same_rows(
        run("daily_spikes", **build_sales_tables(*totals)),
        [(1, MONDAY, 11, 2.0, 5.5), (5, day(120), 8, 1.5, 16 / 3)],
    )


def test_demand_curve_check(run):
    orders = [
        (1, date(2021, 1, 1), None, None),
        (2, date(2021, 1, 1), None, None),
        (3, None, None, None),
    ]
    rows = sorted(run("demand_curve_check", shop_orders=orders).collect())
    assert (len(rows), rows[-1].order_date) == (365, date(2021, 12, 31))
    assert rows[0][1:4] == pytest.approx((2, 200, 3.851030), abs=1e-5)
    # 1 October: sin(t) = -0.999917 and a month scale of 1.12. The harmonic curve is negative on this date.
    assert rows[273][1:4] == pytest.approx((0, 190.402800, 0), abs=1e-5)
    assert sum(row.expected_orders for row in rows) == pytest.approx(2)
    assert (rows[0].ratio * rows[0].expected_orders, rows[273].ratio) == pytest.approx(
        (2, 0)
    )


def test_store_demand_shape_recovers_a_known_curve(run):
    dates = [date(2020, 1, 1) + timedelta(days=index) for index in range(365)]
    scales = [1, 1.06, 1.12, 1.18, 1.24, 1.3, 1.3, 1.24, 1.18, 1.12, 1.06, 1]
    counts = [
        round((80 + 25 * math.sin(math.tau * index / 365)) * scales[dt.month - 1])
        for index, dt in enumerate(dates)
    ]
    date_agent_pairs = [
        (dt, 1) for dt, count in zip(dates, counts) for _ in range(count)
    ] + [(dt, 2) for dt in dates[1:]]
    orders = [
        (order_id, dt, agent_id, None)
        for order_id, (dt, agent_id) in enumerate(date_agent_pairs)
    ]
    (shape,) = run(
        "store_demand_shape", shop_orders=orders, sales_agents=[(1, 10), (2, 20)]
    ).collect()
    assert shape == pytest.approx((10, 365, 80, 25, 0.25), abs=0.05)


def test_forecast_error_breakdown(run):
    log = [
        (1, "m", MONDAY, 10, 13.0),
        (2, "m", day(1), 0, -4.0),
        (1, "m", day(2), 5, math.nan),
        (1, "m", None, 5, 5.0),
    ]
    monday = (1, 3.0, 3.0, 3.0, 0.3)
    tuesday = (1, -4.0, 4.0, 4.0, None)
    overall = (2, -0.5, 3.5, math.sqrt(12.5), 0.7)
    periods = {(1, 1): monday, (None, 1): monday, (1, 2): tuesday, (None, 2): tuesday}
    periods |= {(1, None): overall, (None, None): overall}
    expected = [("m", *period, *errors) for period, errors in periods.items()]
    assert_same_rows(run("forecast_error_breakdown", forecast_log=log), expected)


def test_key_violations(run):
    orphan_line = (70, 9, None, None)
    counts_df = run(
        "key_violations",
        shop_orders=[
            (1, MONDAY, 5, 6),
            (2, None, 50, None),
            (3, None, None, 60),
            (4, None, 50, 6),
        ],
        order_lines=[
            (7, 1, 1, None),
            (7, 1, 1, None),
            (7, 1, None, None),
            (70, 2, 1, None),
            *[orphan_line] * 2,
        ],
        products=[(7, None, None)],
        sales_agents=[(5, None)],
        shop_clients=[(6,)],
        model_settings=[
            ("a", "eta", "1"),
            ("a", "eta", "2"),
            ("a", "ETA", "1"),
            ("a", "n" * 30, "v" * 4000),
        ],
    )
    assert {row[:2]: row.n_rows for row in counts_df.collect()} == {
        ("order_lines", "repeated_key"): 3,
        ("order_lines", "null_quantity"): 3,
        ("order_lines", "unknown_order"): 2,
        ("order_lines", "unknown_product"): 3,
        ("shop_orders", "null_date"): 3,
        ("shop_orders", "unknown_client"): 1,
        ("shop_orders", "unknown_agent"): 2,
        ("shop_orders", "no_lines"): 2,
        ("model_settings", "repeated_key"): 1,
        ("model_settings", "too_long"): 0,
    }


def test_known_year_requests(run):
    raw_dates = {
        1: " 05-jan-24 ",
        2: "29-FEB-2024",
        3: "01-JAN-50",
        4: "29-FEB-23",
        5: None,
    }
    requests = [
        (request_id, text, None, -1, 0) for request_id, text in raw_dates.items()
    ] * 2
    orders = [
        (1, MONDAY, None, None),
        (2, date(2022, 5, 5), None, None),
        (3, None, None, None),
    ]
    expected = [(1950, 0, 0, 1), (2022, 1, 0, 0), (2024, 1, 2, 0)]
    assert_same_rows(
        run("known_year_requests", day_requests=requests, shop_orders=orders), expected
    )


def test_model_comparison_weights_shared_days_equally(run):
    nightly = [
        (1, 0, 11.0),
        (1, 0, 13.0),
        (1, 1, 14.0),
        (1, 2, 99.0),
        (2, 0, 12.0),
        (3, 0, 10.0),
    ]
    notebook = [(1, 0, 6.0), (1, 1, 7.0), (2, 0, 8.0), (3, 1, 10.0)]
    scores = {"nightly": nightly, "notebook": notebook, "Notebook": [(3, 0, 1.0)]}
    log = [
        (series, name, day(n), 10, value)
        for name, rows in scores.items()
        for series, n, value in rows
    ]
    assert_same_rows(
        run("model_comparison", forecast_log=log),
        [(1, 2, 3.0, 3.5, "nightly"), (2, 1, 2.0, 2.0, "tie")],
    )


def test_settings_error_precedence(run):
    settings_sets = {
        "all three": [("Eta", "1"), ("eta", "2"), ("eta", "3")],
        "last two": [("eta", "0.3"), ("eta", ".3"), ("max_depth", "0")],
        "ten digits": [("num_round", "1000000000")],
        "fine": [
            ("num_round", " 007"),
            ("num_round", "007 "),
            ("eta", "1"),
            ("gamma", "anything"),
        ],
    }
    rows = [(name, *pair) for name, pairs in settings_sets.items() for pair in pairs]
    assert_same_rows(
        run("model_settings_check", model_settings=rows),
        [
            ("all three", "unknown_name", None, None, None),
            ("last two", "conflict", None, None, None),
            ("ten digits", "bad_value", None, None, None),
            ("fine", None, 7, 6, 1.0),
        ],
    )


def test_pivot_line_status_precedence(run):
    malformed_lines = ["2022-13,x", "2022-13,x,,,,,,", "2022-12,1.,,,,,,"]
    lines = export(
        1,
        "pivot",
        "2022-01,1,1,1,1,1,1,1",
        *malformed_lines,
        ' "2022-03",-1.5,,3,4,5,6,'
    )
    assert_same_rows(
        run("pivot_csv_load", export_lines=lines).drop("file_id", "outlet_id"),
        [
            (2, "bad_fields", *[None] * 8),
            (3, "bad_date", *[None] * 8),
            (4, "bad_number", *[None] * 8),
            (5, "ok", "2022-03", -1.5, None, 3.0, 4.0, 5.0, 6.0, None),
        ],
    )


def test_prediction_line_status_precedence(run):
    header = '\N{BYTE ORDER MARK}"prediction", Case_Id ,ACTUAL'
    lines = export(
        1,
        "predictions",
        header,
        "x,30-FEB-24",
        "x,30-FEB-24,1",
        "1,29-FEB-24,1.5",
        "2.5,01-jan-50,",
    )
    lines += export(2, "predictions", "CASE_ID,ACTUAL,ACTUAL", "x")
    assert_same_rows(
        run("predictions_csv_load", export_lines=lines).drop("outlet_id"),
        [
            (2, 2, "bad_header", None, None, None),
            (1, 2, "bad_fields", None, None, None),
            (1, 3, "bad_date", None, None, None),
            (1, 4, "bad_number", None, None, None),
            (1, 5, "ok", date(1950, 1, 1), None, 2.5),
        ],
    )


def test_product_series_filled(run):
    rows = sorted(
        run(
            "product_series_filled",
            **build_sales_tables((1, day(0), 14), (1, day(5), 0), (1, day(365), 7))
        ).collect()
    )
    assert len(rows) == 366
    assert {offset: rows[offset][2:] for offset in (0, 5, 6, 7, 363, 364, 365)} == {
        0: (14, False, None, None),
        5: (0, False, None, None),
        6: (0, True, 2.0, None),
        7: (0, True, 0.0, None),
        363: (0, True, 0.0, None),
        364: (0, True, 0.0, 14),
        365: (7, False, 1.0, 0),
    }


def test_top_products_break_ties_by_id_and_compute_share_over_all_eligible_products(
    run,
):
    units = {1: 1, 2: 3, 3: 1, 4: 3, 5: 1, 6: 1, 7: 0, 8: -9, 9: 4}
    tables = build_sales_tables(*((product, MONDAY, n) for product, n in units.items()))
    top_products_df = run(
        "quarter_top_products", products=[(1, None, None), (9, "beds", None)], **tables
    )
    assert_same_rows(
        top_products_df.drop("year", "quarter"),
        [
            (None, 1, 2, 3, 0.3),
            (None, 2, 4, 3, 0.3),
            (None, 3, 1, 1, 0.1),
            (None, 4, 3, 1, 0.1),
            (None, 5, 5, 1, 0.1),
        ]
        + [("beds", 1, 9, 4, 1.0)],
    )


def test_calendar_rollup_sums_orders_and_counts_distinct_clients(run):
    orders = [
        (1, MONDAY, None, 8),
        (2, date(2024, 2, 1), None, 8),
        (3, date(2024, 4, 1), None, None),
    ]
    lines = [
        (7, 1, 2, None),
        (7, 1, 2, None),
        (7, 2, 3, None),
        (7, 3, 5, None),
        (7, 3, None, None),
    ]
    assert_same_rows(
        run("sales_calendar_rollup", shop_orders=orders, order_lines=lines),
        [
            (None, "month", 2024, 1, 1, 4, 1, 1),
            (None, "month", 2024, 1, 2, 3, 1, 1),
            (None, "month", 2024, 2, 4, 5, 1, 0),
            (None, "quarter", 2024, 1, None, 7, 2, 1),
            (None, "quarter", 2024, 2, None, 5, 1, 0),
            (None, "year", 2024, None, None, 12, 3, 1),
            (None, "all", None, None, None, 12, 3, 1),
        ],
    )


@pytest.mark.parametrize("client", [8, None])
def test_calendar_rollup_does_not_deduplicate_orders(run, client):
    rollup_df = run(
        "sales_calendar_rollup",
        shop_orders=[(1, MONDAY, None, client)] * 2,
        order_lines=[(7, 1, 2, None)],
    )
    assert {row[-3:] for row in rollup_df.collect()} == {
        (4, 2, int(client is not None))
    }


def test_decomposition_requires_24_months_and_detects_december_peak(run):
    months = [date(2020 + index // 12, index % 12 + 1, 1) for index in range(24)]
    totals = [
        (1, month, 10 + index + 12 * (month.month == 12))
        for index, month in enumerate(months)
    ]
    rows = sorted(
        run(
            "seasonal_decomposition",
            **build_sales_tables(*totals, (2, months[0], 1), (2, months[22], 1))
        ).collect()
    )
    assert len(rows) == 24
    assert_same_rows(
        [tuple(rows[index]) for index in (5, 6, 11, 17, 23)],
        [
            (1, "2020-06", 15, None, -1.0, None),
            (1, "2020-07", 16, 17.0, -1.0, 0.0),
            (1, "2020-12", 33, 22.0, 11.0, 0.0),
            (1, "2021-06", 27, 28.0, -1.0, 0.0),
            (1, "2021-12", 45, None, 11.0, None),
        ],
    )


def test_seasonal_mean_backtest(run):
    # Two January Mondays in different years, and two other days.
    totals = [(1, date(2021, 1, 4), 10), (1, date(2021, 6, 1), 20)]
    totals += [(1, date(2023, 1, 2), 13), (1, date(2023, 1, 3), 11)]
    result_df = run(
        "seasonal_mean_backtest", **build_sales_tables(*totals, (2, MONDAY, 5))
    )
    assert_same_rows(result_df, [(1, 2023, 2, 2, 3.5, math.sqrt(12.5), 0.5)])


def test_seasonal_mean_forecast_fallback_order(run):
    training = [
        (1, date(2023, 1, 2), 10),
        (1, date(2023, 2, 6), 20),
        (1, date(2023, 2, 8), 60),
    ]
    holdout = [(1, MONDAY, 1), (1, date(2024, 3, 4), 2), (1, day(1), 3), (2, MONDAY, 4)]
    predictions = [(None, None)] * 3 + [
        (10.0, "month_weekday"),
        (15.0, "weekday"),
        (30.0, "product"),
        (None, "none"),
    ]
    expected = [
        total + prediction for total, prediction in zip(training + holdout, predictions)
    ]
    assert_same_rows(
        run("seasonal_mean_forecast", **build_sales_tables(*training, *holdout)),
        expected,
    )


def test_series_autocorrelation(run):
    # Product 1 deviates from its mean by 3, then -1 for six days, then 3, so the sum of squares is 24.
    result_df = run(
        "series_autocorrelation",
        **build_sales_tables(
            (1, day(0), 4), (1, day(7), 4), (2, day(0), 5), (2, day(1), 5)
        )
    )
    long_lag_rows = [
        (product, lag, 0, None) for product in (1, 2) for lag in (182, 364)
    ]
    assert_same_rows(
        result_df,
        [
            (1, 1, 7, -1 / 24),
            (1, 7, 1, 9 / 24),
            (2, 1, 1, None),
            (2, 7, 0, None),
            *long_lag_rows,
        ],
    )


def test_series_head(run):
    totals = [(1, day(2 * n), n - 1) for n in range(6, -1, -1)] + [
        (2, MONDAY, 3),
        (2, MONDAY, 4),
        (3, None, 1),
    ]
    first_five = [
        (1, 1, day(0), -1),
        (1, 2, day(2), 0),
        (1, 3, day(4), 1),
        (1, 4, day(6), 2),
        (1, 5, day(8), 3),
    ]
    assert_same_rows(
        run("series_head", **build_sales_tables(*totals)),
        [*first_five, (2, 1, MONDAY, 7)],
    )


def test_weekday_pattern_check(run):
    # Monday lies on the curve's mean. Saturday-only sales give sin(4 pi / 7) / sqrt(3).
    totals = [(1, day(0), 5), (2, day(5), 9), *((3, day(n), 2) for n in range(7))]
    expected = [(1, 1, 2, 0.0), (2, 6, 1, 0.562875), (3, 1, 1, None)]
    assert_same_rows(
        run("weekday_pattern_check", **build_sales_tables(*totals)),
        expected,
        tolerance=1e-6,
    )


def test_worst_forecast_days_break_ties(run):
    scores = [
        (0, 11.0),
        (1, 15.0),
        (1, 5.0),
        (2, 12.0),
        (3, 8.0),
        (4, 12.0),
        (5, math.inf),
    ]
    result_df = run(
        "worst_forecast_days",
        forecast_log=[(1, "m", day(n), 10, value) for n, value in scores],
    )
    expected = [
        (1, day(1), 10, 5.0, 5.0),
        (2, day(2), 10, 12.0, 2.0),
        (3, day(3), 10, 8.0, 2.0),
    ]
    assert_same_rows(result_df.drop("series_id", "model_name"), expected)


def test_year_over_year_sales_look_back_exactly_one_year(run):
    totals = [
        (1, date(year, 3, 1), units)
        for year, units in {2019: 8, 2021: 4, 2022: 0, 2023: 6}.items()
    ]
    assert_same_rows(
        run("year_over_year_sales", **build_sales_tables(*totals)).drop("product_id"),
        [
            ("2019-03", 8, None, None),
            ("2021-03", 4, None, None),
            ("2022-03", 0, 4, -1.0),
            ("2023-03", 6, 0, None),
        ],
    )
