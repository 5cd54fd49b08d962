"""Synthetic shop data in which nearly every row is an edge case. All values, including malformed text, are made up.

Values are drawn from short lists to produce duplicate keys, timestamp ties and combinations of edge cases.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import random
from decimal import Decimal

from tests.support import make_fact_row, parse_utc

USERS = ["guest"] * 6 + [
    "ann",
    "Ann",
    "ann ",
    "bob",
    "0",
    "zo\u00eb",
    "zoe\u0308",
    "～",
    "😀",
    'q"t',
    "u" * 65,
]
SKUS = ["kettle"] * 4 + [
    "Kettle",
    " kettle",
    "mug",
    "a,b",
    "tée",
    "￮",
    "🫖",
    "NA",
    "s" * 70,
    *"cdefghij",
]
EMAILS = [None, "", " ", "unknown@example.com", "a@x.test", " A@X.test "]
EMAILS += ["É@x.test", "é@x.test", "b@x.test\t", "e" * 300]
COUNTRIES = [None, "", "NA", "US", "us", " US", "UNKNOWN", "Färöer Ö", "null"]
NAMES = [
    None,
    "",
    "Red mug",
    "red  MUG",
    'Mug, 12"',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
]
NAMES += ["Unknown Product", "42", "é" * 130]
CATEGORIES = [None, "", "Kitchen", "Kitchen", "kitchen", "UNKNOWN", "Café", "c" * 101]
PRICE_TEXTS = [None, "", "9.95", " 9.955 ", "-1.005", "+.5", "7.", "1.2e2", "1E-400"]
PRICE_TEXTS += ["12,45", "$9", "\t3", "NaN", "1e10"]
SIGNUP_TIMES = [
    None,
    "",
    "2024-02-29",
    "2023-02-29",
    "2024-01-05 09:30:00",
    "0000-00-00",
    "05.01.2024",
    " 2024-01-05",
]
MONEY = [
    None,
    "0.00",
    "0.01",
    "9.95",
    "9.95",
    "10.00",
    "-0.75",
    "1234.50",
    "9999999999.99",
]

# Timestamps on both sides of midnight, the autumn DST transition, and month and year boundaries.
SALE_TIMES = [
    *(
        "2024-11-03T03:45:00",
        "2024-11-03T04:45:00",
        "2024-11-27T23:59:59.999999",
        "2024-11-28T00:00:00",
    ),
    *(
        "2024-12-02T23:59:59",
        "2024-12-03T00:00:00",
        "2024-12-31T23:30:00",
        "2025-01-01T00:10:00",
    ),
    *(
        "2025-01-01T00:20:00",
        "2025-01-01T00:40:00",
        "2025-01-01T13:00:00",
        "2025-02-01T00:00:00",
    ),
    *(
        "2025-02-28T08:00:00",
        "2025-03-01T00:00:00",
        "2025-03-01T00:30:00",
        "2025-03-20T19:00:00",
    ),
]
PULL_TIMES = [
    *(
        "2025-02-28T23:59:59.999999",
        "2025-03-01T00:00:00",
        "2025-03-09T05:29:00",
        "2025-03-09T05:31:00",
    ),
    *(
        "2025-03-10T00:00:00",
        "2025-03-21T23:00:00",
        "2025-04-01T00:00:00",
        "2025-04-04T12:00:00.000001",
    ),
]

# JSON literals per field, as (valid, invalid) lists. An invalid value makes the order unusable; None omits the key.
_CREATED = (
    [
        '"2025-02-27T10:00:00Z"',
        '"2025-02-28"',
        '"2025-03-01T01:00:00+02:00"',
        '"2025-02-28 23:00:00"',
    ]
    + [
        '"2025-03-19T23:59:59.999999999Z"',
        '"2025-03-20T00:00:00"',
        '"2025-03-19T06:00:00-18:00"',
    ]
    + [
        '"2025-03-09T02:30:00"',
        '"2025-04-01T05:30:00.5+05:30"',
        '"2025-04-02"',
        '"1969-12-31T23:59:59.5-00:00"',
    ],
    [
        None,
        "null",
        '""',
        "1740960001",
        '"2025-02-30"',
        '"2025-03-01T24:00:00Z"',
        '"2025-03-01T10:00Z"',
        '"NaT"',
    ]
    + [
        '"2025-03-01T10:00:00+18:01"',
        '"2025-03-01\\n"',
        '"2025-03-01Z"',
        '"2025-3-1"',
        '"0000-01-01"',
        "[]",
    ],
)
_AMOUNT = (
    [None, "null", "0", "21", "19.995", "-3.005", "1.5e2", "17.800000000000004"],
    ['"21"', "1e21", "true", "{}"],
)
_CURRENCY = ([None, "null", '""', '"EUR"', '"US Dollar"', '"\\u20ac"'], ["840", "[]"])
_QTY = (
    [None, "1", "1", "2", "3", "-1", "0", "2000000000", "null"],
    ['"2"', "1.5", "2.0", "2147483648", "false"],
)
_PRICE = (
    [None, "null", "0", "10.5", "1.005", "-1.005", "0.004", "9999999999.99", "2e1"],
    ['"n/a"', "9999999999.995"],
)
_METADATA = [
    None,
    "null",
    "{}",
    '["promo"]',
    '"{\\"promo\\":\\"X\\"}"',
    '{"Promo":"X"}',
] + [
    f'{{"promo":{promo},"note":"a,]\\"}}"}}'
    for promo in ("null", '""', '"AÑO "', "15", '{"code":"X"}')
]
_EXTRAS = {
    "store": [
        "16",
        "16.0",
        '"16"',
        "9223372036854775807",
        "9223372036854775808",
        "null",
    ],
    "channel": ['"app"', "7", '""'],
    "Channel": ['"other case"'],
    "shipping": [
        '{"method":"post","fee":3.955}',
        '{"method":1,"fee":"3"}',
        '"post"',
        '{"fee":1e15}',
    ],
    "doc_seq": ["-1"],
    "a.b `c`": ["[1,{}]"],
    "": ["true"],
}
_INVALID_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "[]",
    "7",
    '"text"',
    '{"a":1,}',
    "{'a':1}",
    '{"a":NaN}',
    '{"error":"slow"}',
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_user() -> tuple:
        return (
            choice([None, "", *USERS[:-2]]),
            choice(EMAILS),
            choice(SIGNUP_TIMES),
            choice(COUNTRIES),
        )

    def random_product() -> tuple:
        return (
            choice([None, "", *SKUS[:-2]]),
            choice(NAMES),
            choice(CATEGORIES),
            choice(PRICE_TEXTS),
        )

    def sample_extracts(rows: list[tuple]) -> list[tuple]:
        return [(*choice(rows), parse_utc(choice(SALE_TIMES))) for _ in range(200)]

    def random_timestamp() -> dt.datetime | None:
        return choice([None, parse_utc(choice(SALE_TIMES))])

    json_arrays = [_random_json_array(rng) for _ in range(25)]
    fact_rows = [_random_fact_row(rng) for _ in range(160)]
    chained_accounts = [
        (f"link{i + offset:02d}", f"{i}@x.test", None, None)
        for i in range(20)
        for offset in (0, 1)
    ]
    return {
        "order_feed": [
            (7 * i - 50, parse_utc(choice(PULL_TIMES)), _random_payload(rng))
            for i in range(600)
        ],
        "order_files": [
            (100 - i, parse_utc(PULL_TIMES[0]), choice(json_arrays)) for i in range(40)
        ],
        "csv_files": [
            (i, "users", _random_csv_export(rng, _USER_HEADER, random_user))
            for i in range(30)
        ]
        + [
            (i, "products", _random_csv_export(rng, _PRODUCT_HEADER, random_product))
            for i in range(30, 60)
        ],
        "user_accounts": [random_user() for _ in range(40)] * 2 + chained_accounts,
        "product_catalog": [random_product() for _ in range(60)] * 2,
        "user_extracts": sample_extracts([random_user() for _ in range(25)]),
        "product_extracts": sample_extracts([random_product() for _ in range(40)]),
        "mart_fact_order": fact_rows + fact_rows[:20],
        "mart_dim_user": [
            (
                choice(["idle", *USERS[:-3]]),
                choice(EMAILS),
                random_timestamp(),
                choice(COUNTRIES),
                random_timestamp(),
            )
            for _ in range(30)
        ]
        + [("idle", None, None, "IS", None)] * 2,
        "mart_dim_product": [
            (
                choice(["unsold", *SKUS[:-1]]),
                choice(NAMES),
                choice(CATEGORIES),
                _random_money(rng),
            )
            for _ in range(50)
        ]
        + [("mug", "Mug", "Kitchen", None)] * 2,
        "run_state": [
            (text, None)
            for text in (
                None,
                "2025-02-01",
                "2025-02-28",
                "2025-02-30",
                "2025-3-9",
                "later",
            )
        ],
    }


def _random_money(rng: random.Random) -> Decimal | None:
    text = rng.choice(MONEY)
    return text and Decimal(text)


def _random_fact_row(rng: random.Random) -> dict:
    order_number = rng.choice([0, rng.randrange(40), rng.randrange(40)])
    sale_time = SALE_TIMES[
        (order_number + rng.choice([0, 0, 0, 1])) % len(SALE_TIMES) - 1
    ]
    return make_fact_row(
        f"o{order_number}",
        rng.choice(SKUS),
        sale_time,
        user_id=USERS[(order_number + rng.choice([0, 0, 0, 0, 1])) % len(USERS)],
        qty=rng.choice([None, 0, -2, 1, 1, 3, 2_000_000_000]),
        price=_random_money(rng),
        line_total=_random_money(rng),
        amount=_random_money(rng),
        currency=rng.choice([None, "", "USD", "USD", "USD", "usd", "US Dollar"]),
        promo_code=rng.choice([None, None, "", "SPRING", "é" * 51]),
    )


def _random_field(
    rng: random.Random, valid_values: list, invalid_values: list
) -> str | None:
    return rng.choice(invalid_values if rng.random() < 0.04 else valid_values)


def _random_json_object(rng: random.Random, fields: dict[str, str | None]) -> str:
    members = [
        f"{json.dumps(key)}:{value}"
        for key, value in fields.items()
        if value is not None
    ]
    rng.shuffle(members)
    return "{" + rng.choice([",", " ,\r\n\t"]).join(members) + "}"


def _random_item(rng: random.Random) -> str:
    sku = _random_field(rng, [None, "null", '""', *map(json.dumps, SKUS)], ["5", "{}"])
    item = _random_json_object(
        rng,
        {
            "sku": sku,
            "qty": _random_field(rng, *_QTY),
            "price": _random_field(rng, *_PRICE),
        },
    )
    return _random_field(rng, [item], ["null", "3", "[]"])


def _random_document(rng: random.Random) -> str:
    invalid_ids = [None, "null", '""', "70412"]
    items = f"[{','.join(_random_item(rng) for _ in range(rng.randint(1, 3)))}]"
    extra_key = rng.choice(list(_EXTRAS))
    fields = {
        "order_id": _random_field(
            rng, ['"o0"', '"o0 "', *[f'"o{rng.randrange(120)}"'] * 4], invalid_ids
        ),
        "user_id": _random_field(
            rng,
            [json.dumps(rng.choice(USERS), ensure_ascii=rng.random() < 0.5)],
            invalid_ids,
        ),
        "created_at": _random_field(rng, *_CREATED),
        "amount": _random_field(rng, *_AMOUNT),
        "currency": _random_field(rng, *_CURRENCY),
        "items": _random_field(rng, [items], [None, "null", "[]", "[ ]", "{}", '"[]"']),
        "metadata": rng.choice(_METADATA),
        extra_key: rng.choice(_EXTRAS[extra_key]),
    }
    return _random_json_object(rng, fields)


def _corrupt_json(rng: random.Random, text: str) -> str | None:
    return rng.choice(
        [
            text[:-1],
            text + " x",
            text + text,
            text + "]",
            text + ",1",
            rng.choice(_INVALID_PAYLOADS),
        ]
    )


def _random_payload(rng: random.Random) -> str | None:
    document = _random_document(rng)
    return (
        _corrupt_json(rng, document)
        if rng.random() < 0.1
        else rng.choice([document, f" {document}\n"])
    )


def _random_json_array(rng: random.Random) -> str | None:
    elements = [
        _random_field(rng, [_random_document(rng)], ["null", "7", "[]"])
        for _ in range(rng.randrange(12))
    ]
    text = f"[{','.join(elements)}]"
    return _corrupt_json(rng, text) if rng.random() < 0.3 else text


_USER_HEADER = ("user_id", "email", "created_at", "country")
_PRODUCT_HEADER = ("sku", "name", "category", "price")


def _random_csv_export(
    rng: random.Random, header: tuple[str, ...], make_record
) -> str | None:
    if rng.random() < 0.1:
        return rng.choice([None, "", "\N{BYTE ORDER MARK}", "\r\n\n"])
    column_indices = rng.sample(range(5), rng.randint(1, 5))
    buffer = io.StringIO(newline="")
    line_ending = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        buffer,
        lineterminator=line_ending,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    buffer.write(rng.choice(["", "", "\N{BYTE ORDER MARK}", line_ending]))
    writer.writerow([(*header, header[0].upper())[i] for i in column_indices])
    for _ in range(rng.randrange(8)):
        values = [(*make_record(), "extra")[i] for i in column_indices]
        writer.writerow(
            rng.choices([values, values[:1], [], [*values, ""]], [20, 3, 2, 1])[0]
        )
    return rng.choice([buffer.getvalue(), buffer.getvalue().removesuffix(line_ending)])
