"""Generate a small store dataset with edge-case rows and hot keys that account for a third of their table.

All names and addresses are synthetic.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from tallyhouse.domain import CATEGORIES
from tests.support import add_file, parse_ts

HOT_CUSTOMER = 7
HOT_PRODUCT = 3
HOT_ORDER = 2**40

WORDS = {
    "first_name": ["Ana", "Émile", "Mary Jo"],
    "last_name": ["Öst", "Lee-Park"],
    "city": ["Oakby", "Zürn"],
    "country": ["Norland"],
    "mail_domain": ["One.example", "two.example"],
    "word": ["rING", "élan", "tin can"],
}

_NAMES = [
    None,
    "",
    " ",
    "Solo",
    " Ana B.\tÖst ",
    "ANA ÖST",
    "ana öst",
    "Ana Öst",
    "Ив Ким",
    "Li " * 300,
]
_EMAILS = [None, "", "  ", "a@", "@b", "a@@b", "a b@c", "a@b\n", "a\t@b"]
_EDGE_CASE_CATEGORIES = [
    None,
    "",
    "toys",
    " Toys ",
    "Toys\t",
    "HOME & GARDEN",
    "Ünknown",
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    parse_ts("1969-12-31 23:59:59.5"),
    parse_ts("1970-01-19 15:04:19"),
    parse_ts("2011-12-30 12:00"),
    parse_ts("2021-01-01"),
    parse_ts("2025-10-01"),
    parse_ts("2025-10-03"),
    parse_ts("2025-12-31 23:59:59.999999"),
    parse_ts("2026-01-01"),
    parse_ts("2026-01-01 00:00:00.000001"),
]


def make_word_list_rows() -> list[tuple]:
    terms = [(kind, term) for kind, terms in WORDS.items() for term in terms]
    return [(5 * i, kind, term) for i, (kind, term) in enumerate(terms)]


def write_messy_store(folder: Path) -> None:
    rng = random.Random(11)
    customers = _make_customers(rng)
    products = _products(rng)
    orders = _make_orders(
        rng, [row[0] for row in customers], [row[0] for row in products]
    )
    tables = {
        "store_customers": customers,
        "store_products": products,
        "store_orders": orders,
        "order_chunks": _make_order_chunks(rng, orders),
        "word_lists": make_word_list_rows(),
        "order_returns": _make_returns(random.Random(12), orders),
    }
    for table, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            add_file(folder, table, rows[part::3])


def _maybe_inject_edge_case(rng: random.Random, value, edge_cases: list):
    return rng.choice(edge_cases) if rng.random() < 0.15 else value


def _make_timestamp(rng: random.Random) -> datetime | None:
    """Return a timestamp biased toward month boundaries, using fixed steps to produce ties and exact gaps."""
    month_start = datetime(
        rng.choice([2024, 2025]), rng.choice([1, 2, 3, 6, 9, 10, 12]), 1
    )
    base_ts = month_start + timedelta(
        days=rng.choice([0, 0, 0, 1, 7, 12, 20]), minutes=15 * rng.randint(-8, 8)
    )
    return _maybe_inject_edge_case(
        rng,
        base_ts + timedelta(microseconds=rng.choice([0, 0, 0, 1])),
        _EDGE_CASE_TIMESTAMPS,
    )


def _make_customers(rng: random.Random) -> list[tuple]:
    rows = []
    for customer_id in [-4, 0, 2**62, *range(1, 130, 2)]:
        email = rng.choice(
            [
                " Shared@Mail.example",
                f"u{customer_id // 5}@x.example",
                f"{customer_id}@x.example",
            ]
        )
        registration_date = datetime(
            rng.choice([2023, 2024, 2025]), rng.choice([1, 2, 9]), 1
        )
        rows.append(
            (
                customer_id,
                rng.choice([*_NAMES, *[f"Kim No{customer_id // 7}"] * 10]),
                _maybe_inject_edge_case(rng, email, _EMAILS),
                _maybe_inject_edge_case(
                    rng, rng.randint(18, 90), [None, -1, 17, 91, 2**40]
                ),
                _maybe_inject_edge_case(rng, "Oakby", [None, "", " oakby ", " "]),
                _maybe_inject_edge_case(
                    rng, rng.choice(["Norland", "norland"]), [None, "", "Süd"]
                ),
                _maybe_inject_edge_case(rng, registration_date, _EDGE_CASE_TIMESTAMPS),
            )
        )
    return rows


def _products(rng: random.Random) -> list[tuple]:
    return [
        (
            product_id,
            _maybe_inject_edge_case(
                rng,
                f"rING box {product_id}",
                [None, "", "\n", " éLAN\nx", '"Q" ' * 900],
            ),
            rng.choice([*CATEGORIES, *_EDGE_CASE_CATEGORIES, *["Toys", None] * 6]),
            _maybe_inject_edge_case(
                rng,
                rng.choice([10.0, rng.randint(500, 120_000) / 100]),
                [None, 0.0, -2.5, 2499.99],
            ),
            _maybe_inject_edge_case(rng, rng.randint(0, 2000), [None, 0, -7, 90_000]),
            _maybe_inject_edge_case(rng, rng.randint(10, 50) / 10, [None, 0.0, 5.5]),
        )
        for product_id in [-1, 0, 2**61, *range(3, 150, 3)]
    ]


def _make_orders(
    rng: random.Random, customer_ids: list[int], product_ids: list[int]
) -> list[tuple]:
    rows = [
        (
            order_id,
            _maybe_inject_edge_case(
                rng,
                rng.choice([HOT_CUSTOMER, *rng.sample(customer_ids[:-5], 2)]),
                [None, 9000],
            ),
            _maybe_inject_edge_case(
                rng,
                rng.choice([HOT_PRODUCT, *rng.sample(product_ids[:-4], 2)]),
                [None, 9000],
            ),
            _maybe_inject_edge_case(rng, rng.randint(1, 5), [None, 0, -3, 120]),
            _make_timestamp(rng),
        )
        for order_id in [-(2**62), 2**62, *range(-9, 3600, 3)]
    ]
    single_order_months = [
        (1, 1, 6, None, parse_ts("2020-10-05")),
        (2, 1, 6, 0, parse_ts("2020-12-05")),
    ]
    hot_key_duplicates = [(HOT_ORDER, 9, 12, 2, parse_ts("2025-03-08 10:00"))] * 650
    return rows + rng.choices(rows, k=60) + single_order_months + hot_key_duplicates


def _make_order_chunks(rng: random.Random, orders: list[tuple]) -> list[tuple]:
    edge_case_epochs = [
        None,
        -1,
        1_770_000_000_000,
        -(2**63),
        -62135596801,
        253402300799,
        253402300800,
    ]
    conflicting_ids = sorted({row[0] for row in orders})[:70] + list(range(5000, 5040))
    rows = [
        (
            order_id,
            *rng.choice(orders)[1:3],
            _maybe_inject_edge_case(
                rng,
                rng.randint(1, 5),
                [None, -2, 2**31 - 1, 2**31, -(2**31), -(2**31) - 1],
            ),
            _maybe_inject_edge_case(
                rng, 1_767_225_600 + 43_200 * rng.randint(-20, 70), edge_case_epochs
            ),
            chunk_no,
        )
        for chunk_no in (0, 1, 2, 3, 10, 11)
        for order_id in rng.sample(conflicting_ids, 50)
    ]
    return (
        rows + rng.choices(rows, k=20) + [(HOT_ORDER, 9, 15, 1, 1_767_225_600, 2)] * 150
    )


def _make_returns(rng: random.Random, orders: list[tuple]) -> list[tuple]:
    delays = [timedelta(days) for days in (-1, 0, 0, 3, 3, 30, 45)] + [
        timedelta(30, microseconds=-1)
    ]
    rows = [
        (
            7 * i,
            _maybe_inject_edge_case(rng, order_id, [None, 9999, 5001, 5002]),
            _maybe_inject_edge_case(rng, rng.randint(1, 3), [None, 0, -1, 2**31 - 1]),
            _maybe_inject_edge_case(
                rng, (order_date or parse_ts("2026-02-01")) + rng.choice(delays), [None]
            ),
        )
        for i, (order_id, *_, order_date) in enumerate(rng.choices(orders, k=900))
    ]
    return rows + rng.choices(rows, k=40)
