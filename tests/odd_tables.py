"""Small input tables of edge-case rows.

All data is synthetic, including the malformed dates, numbers and headers.
"""

import math
import random
from datetime import date, datetime, time, timedelta

FIRST_DAY = date(2019, 11, 20)
N_DAYS = 1900

CONSTANT_PRODUCT = 101
ZERO_PRODUCT = 102
RETURNED_PRODUCT = 103
LATE_PRODUCT = 104
BULK_PRODUCT = 105

DATE_STRINGS = [
    *(
        "01-JAN-20",
        "16-nov-99",
        "01-Jan-50",
        "31-DEC-49",
        "29-FEB-00",
        "29-FEB-24",
        " 05-MAY-21 ",
    ),
    *(
        "29-FEB-23",
        "31-APR-22",
        "00-JAN-20",
        "32-JAN-20",
        "01-XYZ-20",
        "1-JAN-20",
        "01-JAN-2",
        "01-JAN-202",
    ),
    *(
        "01/JAN/20",
        "2020-01-01",
        "01-JANUARY-20",
        "01-ſEP-20",
        "٠١-JAN-20",
        "01-JAN-20\n",
        "\t01-JAN-20",
        "",
    ),
    *(
        "17-MAR-2022",
        "29-FEB-1900",
        "29-FEB-2000",
        "01-JAN-0001",
        "01-JAN-0000",
        "10-OCT-1582",
        "31-DEC-9999",
    ),
]
NUMBER_STRINGS = [
    *(
        "7",
        "-7",
        "0",
        "-0",
        "007",
        "",
        " ",
        '""',
        ' " 12 " ',
        "9" * 17,
        "12.50",
        "-0.125",
        "1." + "3" * 40,
    ),
    *("9" * 19, "+7", "1e3", "7.", ".5", "--7", "-", "NaN", "1 2", "7\n", "7\r", "٧"),
]


def build_tables():
    rng = random.Random(7)
    orders, lines = _generate_sales(rng)
    return {
        "shop_orders": orders,
        "order_lines": lines,
        "products": [
            *(
                (product_id, ["beds", "Beds", "canapé", "", None][product_id % 5], None)
                for product_id in range(-2, 9)
            ),
            *(
                (product_id, "special", "never described")
                for product_id in range(101, 105)
            ),
            (BULK_PRODUCT, "bulk", None),
            (2**62, "never sold", None),
        ],
        "shop_clients": [
            (client_id,)
            for client_id in (-(2**63), -5, 0, 3, 4, 9, 2**53 + 1, 2**53, 2**63 - 1)
        ],
        "sales_agents": [
            (1, 10),
            (2, 10),
            (3, -20),
            (4, None),
            (5, 2**60 + 1),
            (6, 40),
        ],
        "day_requests": _generate_requests(rng),
        "model_settings": _build_settings(),
        "labelled_cases": _generate_cases(rng),
        "export_lines": _generate_exports(rng),
        "forecast_log": _generate_log(rng),
    }


def _generate_sales(rng):
    orders, lines = [], []

    def add_order(day):
        order_id = 2**40 + 2 * len(orders)
        agent_id = rng.choice([1, 2, 3, 4, 5, 77, None])
        client_id = rng.choice([3, 3, 4, 9, 88, None])
        orders.append((order_id, day, agent_id, client_id))
        return order_id

    def add_line(order_id, day, product_id, quantity):
        delay = timedelta(days=rng.choice([0, 0, 0, 0, -1, 6, 7, 400]))
        time_of_day = rng.choice([time.min, time(2, 30), time.max])
        entered_at = datetime.combine(day or FIRST_DAY, time_of_day) + delay
        lines.append(
            (
                product_id,
                order_id,
                quantity,
                None if rng.random() < 0.05 else entered_at,
            )
        )

    for _ in range(2500):
        day = (
            None
            if rng.random() < 0.03
            else FIRST_DAY + timedelta(rng.randrange(N_DAYS))
        )
        order_id = add_order(day)
        for _ in range(rng.randrange(4)):
            product_id = rng.choice([0, 0, 0, 0, -2, 1, 2, 3, 4, 5, 6, 99])
            add_line(
                order_id,
                day,
                product_id,
                rng.choice([1, 1, 2, 2, 3, 5, 0, -4, 90, None]),
            )
    for offset in range(400):
        day = date(2022, 3, 1) + timedelta(offset)
        add_line(add_order(day), day, CONSTANT_PRODUCT, 3)
    for day, product_id, quantity in [
        (date(2020, 1, 1), ZERO_PRODUCT, 0),
        (date(2023, 1, 1), ZERO_PRODUCT, 0),
        (date(2021, 6, 1), RETURNED_PRODUCT, -2),
        (date(2025, 1, 30), LATE_PRODUCT, 4),
        (date(2020, 2, 29), BULK_PRODUCT, 3_000_000_000),
        (date(2018, 7, 1), 1, None),
    ]:
        add_line(add_order(day), day, product_id, quantity)
    add_order(date(2018, 6, 1))
    add_line(5, FIRST_DAY, 1, 8)
    lines += rng.sample(lines, 150) + [lines[0]] * 40
    rng.shuffle(lines)
    return orders, lines


def _generate_requests(rng):
    counts = [
        (4, 5, 7),
        (0, 2, 1),
        (3, 0, 1),
        (2, 2, 0),
        (2, 2**62, 1),
        (-1, 2, 3),
        (2, None, 3),
        (2, 2, -1),
    ]
    date_strings = [*DATE_STRINGS, None, "   ", "01-JAN-20" * 500]
    rows = [(text, *counts[0]) for text in date_strings] + [
        ("17-MAR-22", *request_counts) for request_counts in counts
    ]
    rows = [(index * 3 - 10, *row) for index, row in enumerate(rows)]
    rows += rows[::4]
    rng.shuffle(rows)
    return rows


def _build_settings():
    param_sets = {
        "forecast": [
            ("num_round", "30"),
            ("num_round", " 30 "),
            ("eta", "0.2"),
            ("max_depth", "deep"),
        ],
        "classifier": [
            ("num_round", "2"),
            ("max_depth", "2"),
            ("eta", "0.5"),
            ("eta", "0.6"),
        ],
        "": [("booster", "anything")],
        "everything wrong": [("Eta", "1"), ("eta", "2"), ("eta", "3")],
        "same value spelt twice": [("eta", "0.3"), ("eta", ".3")],
        "long": [("n" * 31, "1"), ("gamma", "é" * 4000), ("alpha", "0" * 4001)],
    }
    for value in (
        "1",
        "1.",
        "1.000",
        "01",
        ".5",
        "00.50",
        "0",
        "0.0",
        ".",
        "",
        "1.01",
        "-0.3",
        "1e-1",
        "0.3\n",
    ):
        param_sets[f"eta {value!r}"] = [("eta", value)]
    for value in (
        "1",
        "000000001",
        "999999999",
        "0000000001",
        "0",
        "000",
        "1.0",
        "+1",
        "\t1",
    ):
        param_sets[f"count {value!r}"] = [("num_round", value), ("max_depth", value)]
    return [(name, *pair) for name, pairs in param_sets.items() for pair in pairs]


def _generate_cases(rng):
    missing_values = [None, math.nan, math.inf, -math.inf]

    def make_case(case_id):
        target = rng.choice([-3, 0, 7])
        features = [target + rng.random(), *(rng.random() for _ in range(8))]
        features = [
            rng.choice(missing_values) if rng.random() < 0.1 else value
            for value in features
        ]
        is_labelled = case_id % 10 != 0
        return (
            case_id,
            *features,
            None if is_labelled else 5.0,
            target if is_labelled else None,
        )

    return [make_case(case_id) for case_id in range(-20, 180)]


def _generate_exports(rng):
    def make_daily_lines(first_day, n_days):
        days = (first_day + timedelta(offset) for offset in range(n_days))
        return [
            f"{day:%d-%b-%y},{50 + 10 * day.weekday() + rng.randrange(5)}"
            for day in days
        ]

    header = '"DATA_ACHIZITIE","CANTITATE"'
    malformed_lines = ["", ",", "a,b,c", "01-JAN-20", header, "x" * 20_000]
    months = [
        "2022-01",
        '"2022-12"',
        "2022-00",
        "2022-13",
        "22-01",
        "2022-1",
        "0000-01",
        "2022-01\n",
    ]
    predictions = [
        f"17-MAR-24,{actual},{predicted}"
        for actual in NUMBER_STRINGS
        for predicted in (actual, "1")
    ] + malformed_lines
    predictions += [f"{text},1,2.5" for text in DATE_STRINGS] + ["2.5,17-MAR-24,3"]
    files = [
        (1, "daily", 5, [header, *make_daily_lines(date(2023, 6, 1), 300)]),
        (1, "daily", 2, [header, *make_daily_lines(date(2023, 5, 1), 60)]),
        (
            1,
            "daily",
            5,
            [header, *make_daily_lines(date(2024, 1, 1), 20) * 2, "02-JAN-24,"],
        ),
        (
            2,
            "daily",
            1,
            ["03-JAN-20,5", *(f"{text},1" for text in DATE_STRINGS), *malformed_lines],
        ),
        (
            2,
            "daily",
            1,
            [
                header,
                *(
                    f"{day:02d}-FEB-21,{text}"
                    for day, text in enumerate(NUMBER_STRINGS, 1)
                ),
            ],
        ),
        (3, "daily", 1, [header, *make_daily_lines(date(2024, 2, 1), 10)]),
        (4, "daily", 1, [header, "31-DEC-23,8", "01-JAN-24,9"]),
        (
            5,
            "pivot",
            3,
            [
                "LUNA_AN",
                *(f"{month},1,2,3,4,5,6.5," for month in months),
                *malformed_lines,
            ],
        ),
        (
            5,
            "pivot",
            1,
            [
                "",
                *(
                    f"20{n:02d}-01,1,2,3,{text},5,6,7"
                    for n, text in enumerate(NUMBER_STRINGS)
                ),
            ],
        ),
        (6, "pivot", 1, ["", "2021-01,1,1,1,1,1,1,1", "2021-01,,,,,,,"]),
        (
            7,
            "predictions",
            1,
            ['\N{BYTE ORDER MARK}"CASE_ID","ACTUAL","PREDICTION"', *predictions],
        ),
        (7, "predictions", 1, [' "prediction" ,Case_Id,actual', *predictions]),
        (8, "predictions", 1, ["CASE_ID,ACTUAL,ACTUAL", "17-MAR-24,1,2"]),
        (8, "predictions", 1, ["CASE_ID,ACTUAL,PREDICTION,", "17-MAR-24,1,2"]),
        (8, "predictions", 1, [None, "17-MAR-24,1,2"]),
    ]
    return [
        (file_id, line_no, outlet, layout, datetime(2025, 1, export_day), text)
        for file_id, (outlet, layout, export_day, lines) in enumerate(files)
        for line_no, text in enumerate(lines, 1)
        if text is not None
    ]


def _generate_log(rng):
    days = [date(2023, 12, 20) + timedelta(offset) for offset in range(50)]
    rows = [
        (series_id, model, day, rng.randrange(-3, 40), rng.uniform(0, 40))
        for series_id in (1, 2)
        for model in ("nightly", "notebook", "Nightly")
        for day in rng.choices(days, k=70)
    ]
    for index, day in enumerate(days[:9]):
        rows += [(3, "nightly", day, 5, index / 3), (3, "notebook", day, 5, index / 3)]
        rows += [
            (4, "nightly", day, index, 0.1),
            (5, "all zero", day, 0, 0.0),
            (6, "nightly", day, 100, 101.0),
        ]
    rows += [
        (7, "nightly", days[0], actual, prediction)
        for actual, prediction in [(4, 6.0), (6, 4.0), (2, 4.0)]
    ]
    rows += [
        (8, "nightly", days[1], 1, value)
        for value in (math.nan, math.inf, -math.inf, None)
    ]
    rows += [
        (8, "notebook", None, 1, value)
        for value in (5e-324, 1.7976931348623157e308, 0.1 + 0.2, 1e-5)
    ]
    rows += [
        (9, "nightly", date(year, 12, 31), None, 1.0)
        for year in (1949, 1950, 1999, 2049, 2050)
    ]
    rows += [
        (10, name, None, None, None)
        for name in ("", " ", "007", "a/b=c%20+d", "modèle", "_x", ".")
    ]
    return rows + rows[::9]
