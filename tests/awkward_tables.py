"""Small synthetic shop tables with boundary values and intentionally malformed records."""

import random
from decimal import Decimal

from tests.support import make_message, timestamp_at, make_order_message, make_action

ID_LISTS = [
    *[None] * 12,
    *[
        "",
        "null",
        ",",
        "1",
        "2",
        "3",
        "1,2",
        "2,1,2",
        "1,2,3",
        "1,2,3,4",
        "4,3,2,1,0",
        "007,+2,-1",
        "0,",
    ],
    *[
        ",3",
        "1,,2",
        "2, 3",
        "3\n",
        "1.0,x",
        "１",
        "9223372036854775807,9223372036854775808",
        "9" * 30,
    ],
]
INVALID_TIMES = [
    *[
        None,
        "",
        "null",
        "2017-10-16",
        "2017-10-16 ",
        "2017-10-16  09:00:00",
        " 2017-10-16 09:00:00",
    ],
    *[
        "2017-10-16 9:5:1",
        "2017-10-16T09:00:00",
        "2017-10-16 09:00:00\n",
        "2017-10-16 ::",
        "2017-10-16 :30",
    ],
    *[
        "2017-02-30 00:00:00",
        "2017-10-16 24:00:00",
        "2017-10-16 23:59:60",
        "0000-01-01 00:00:00",
    ],
]
EXTREME_TIMES = [
    *[
        "0001-01-01 00:00:00",
        "1582-10-10 00:00:00",
        "1969-12-31 23:59:59",
        "1970-01-01 00:00:00",
    ],
    *["2017-03-12 02:30:00", "2031-01-01 08:00:00", "9999-12-31 23:59:59"],
]
DATES = [
    None,
    "",
    "2017-10-14",
    "2017-10-15",
    "2017-10-15 ",
    "2017-10-18",
    "2017-10-19",
    "2017-10-24",
    "2017-02-30",
]
KEYWORDS = [
    *[None] * 12,
    "",
    " ",
    "null",
    " NULL ",
    "Tea",
    " tea ",
    "green  tea",
    "ÄPFEL",
    "茶",
    "😀",
    "～",
]
PAUSES = [0, 0, 0, 1, 1, 2, 5, 9, 10, 30, 119, 120, 600, 899, 900, 1799, 1800, 1801]
DELAYS = [*[0, 0.25, 1, 3] * 4, 600, 600.001, -600, -600.001, 7200, 250_000]
TEXTS = [
    "a b a",
    "a  ! b. ",
    "",
    "  ",
    " a",
    "B ? a",
    "a\tb",
    "a b\n",
    "é é",
    "?! ，",
    "% 😀 ～",
]
RECORDS = [
    *[
        None,
        "",
        "null",
        "||",
        "=",
        "payCount",
        "|payCount|payCount=2",
        "prepayCount=1|payCount==1||",
    ],
    *[
        "categoryid=1|clickCount=5|orderCount=2|payCount=1",
        "payCount=1|orderCount=2|clickCount=5|categoryid=+02",
    ],
    *[
        "categoryid=1|=|clickCount=-3|orderCount=|orderCount=4|payCount=7=",
        "a=payCount=1|payCount=\n|b",
    ],
    *[
        "categoryid=3|clickCount=1=2|orderCount=x|orderCount=4| payCount=1",
        "categoryid=9223372036854775808",
    ],
]
EDGE_CASE_MESSAGES = [
    *[
        None,
        "",
        " ",
        "null",
        "{}",
        "[]",
        "{'provinceId':1}",
        '{"provinceId":1',
        '{"provinceId":1}{"price":2}',
    ],
    *[
        '{"provinceId":"2","price":"1.005"}',
        '{"orderId":"","provinceId":2,"price":-0.005}',
        '{"price":1e16}',
    ],
    *[
        '{"provinceId":2.5}',
        '{"provinceId":2147483648}',
        '{"orderId":null,"provinceId":null,"price":1.5E2}',
    ],
]


def build_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        "user_visits": _make_visits(rng),
        "user_info": _make_users(),
        "order_events": _make_booked_orders(rng),
        "order_messages": _make_order_messages(rng),
        "text_lines": [
            {
                "line_id": n,
                "received_at": timestamp_at(rng.randrange(12) * 2.5),
                "line_text": rng.choice(TEXTS),
            }
            for n in range(60)
        ],
        "text_messages": [
            make_message(
                n,
                rng.choice([0, 299.999, 300, 450, 600, 1500, 1800]),
                rng.choice([None, *TEXTS]),
            )
            for n in range(90)
        ],
        "packed_records": [
            {"record_id": n, "run_date": rng.choice(DATES), "record": record}
            for n, record in enumerate(RECORDS * 2)
        ],
        "hash_entries": [
            {"hash_key": key, "hash_field": field, "hash_value": "stale"}
            for key in ("order:turnover:province", "other")
            for field in ("1", "01", "99")
        ],
    }


def _make_visits(rng: random.Random) -> list[dict]:
    rows = []
    for session_id in [
        None,
        "",
        "null",
        "NULL",
        "😀",
        "～",
        *[f"s{n}" for n in range(18)],
    ]:
        second = rng.choice([-40_000, 0, 900, 84_000, 230_000])
        user_id = rng.randrange(1, 14)
        for _ in range(rng.choice([1, 2, 7, 30, 60])):
            second += rng.choice(PAUSES)
            row = make_action(
                second,
                session_id,
                rng.choices([user_id, None, user_id + 1], [30, 4, 1])[0],
                click=rng.choice(
                    [None, None, 0, 1, 1, 2, 3, 4, -1, 2**40, rng.randrange(5, 16)]
                ),
                order=rng.choice(ID_LISTS),
                pay=rng.choice([*[None] * 20, *ID_LISTS]),
                delay=rng.choice(DELAYS),
                page_id=rng.choice([None, 0, 1, 1, 2, 3, rng.randrange(4, 60)]),
                search_keyword=rng.choice(KEYWORDS),
                click_product_id=rng.choice([None, 0, *range(1, 15)]),
                order_product_ids=rng.choice(ID_LISTS),
                pay_product_ids=rng.choice(ID_LISTS),
            )
            if rng.random() < 0.3:
                row["visit_date"] = rng.choice(DATES)
            rows.append(row)
    rows += [
        rng.choice(rows) | {"action_time": text}
        for text in INVALID_TIMES + EXTREME_TIMES
    ]
    rows += [
        rng.choice(rows) | {"visit_date": text[:10], "click_category_id": 2**63 - 1}
        for text in EXTREME_TIMES
    ]
    rows += [dict(row) for row in rng.sample(rows, 20)]
    rows += [
        row | {"received_at": timestamp_at(300_000)} for row in rng.sample(rows, 10)
    ]
    rows += [
        make_action(0, "burst", 30, click=1, delay=delay, page_id=99)
        for delay in [0] * 5 + [120] * 5
    ]
    rows += [
        make_action(0, "near burst", 31, click=1, delay=delay)
        for delay in [0] * 5 + [120.001] * 5
    ]
    rng.shuffle(rows)
    return rows


def _make_users() -> list[dict]:
    rows = [
        *[
            (1, 20, "Aster", "f"),
            (2, 40, "Aster", "m"),
            (3, 19, "aster", None),
            (4, 41, "", "null"),
        ],
        *[
            (5, 30, "Birch", "f"),
            (5, 30, "Birch", "f"),
            (6, 30, None, "f"),
            (6, 50, "unknown", "m"),
        ],
        *[
            (7, None, "null", ""),
            (8, None, "Birch", "m"),
            (8, -1, "Birch ", "m"),
            (None, 30, "Aster", "f"),
        ],
        *[(9, 25, "Aster", "f"), (10, 35, "Birch", "m"), (50, 30, "Cedar", "f")],
    ]
    return [dict(zip(("user_id", "age", "city", "sex"), row)) for row in rows]


def _make_booked_orders(rng: random.Random) -> list[dict]:
    ids = [
        None,
        "",
        'a "quoted" \\ id\n}',
        "O1",
        *[f"o{n}" for n in range(0, 70, 2)],
        "o0",
        "o2",
    ]
    prices = [
        *[Decimal("100.50")] * 6,
        None,
        Decimal("0"),
        Decimal("-0.05"),
        Decimal("1234567.00"),
    ]
    provinces = [*[1] * 8, None, 0, -1, 12, 120]
    return [
        {
            "order_id": order_id,
            "province_id": rng.choice(provinces),
            "price": rng.choice(prices),
        }
        for order_id in ids
    ]


def _make_order_messages(rng: random.Random) -> list[dict]:
    def sample_arrival_second() -> float:
        return rng.choice([-3600, -1800, -3, 0, 60, 1800, 11_000]) + rng.choice(
            [0, 0, 0.999, 1, 2, 3, 5]
        )

    msg_ids = rng.sample(range(1000), 200)
    orders = [
        make_order_message(
            msg_ids.pop(),
            sample_arrival_second(),
            f"o{rng.randrange(90)}",
            rng.choice([1, 1, 1, 1, 0, -1]),
            rng.choice(["100.5", "100.5", "100.50", "-20", "999.995"]),
        )
        for _ in range(120)
    ]
    orders.append(
        make_order_message(msg_ids.pop(), 10**11, "far ahead", 0, "9999999999999999.99")
    )
    return orders + [
        make_message(msg_ids.pop(), sample_arrival_second(), value)
        for value in EDGE_CASE_MESSAGES * 2
    ]
