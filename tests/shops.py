"""Small shop datasets for tests. All people, addresses and corrupted values are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.operators.frames import to_struct_type
from ordermill.schemas import (
    CUSTOMERS,
    ORDER_CHANGES,
    ORDER_ITEMS,
    ORDER_STATUSES,
    ORDERS,
    PRODUCTS,
    RUN_LEDGER,
    SIGNUP_LINES,
    Table,
)

Rows = Sequence[tuple]

SMALL_SHOP = {
    CUSTOMERS: [
        (1, "Ada", "ada@example.test", "Elm", date(2023, 1, 1)),
        (2, "O'Neil, Bo", "bo@example.test", None, date(2023, 1, 1)),
        (3, "Cy", "cy@example.test", "Elm", date(2023, 1, 1)),
        (4, "Di", "di@example.test", "Oak", date(2023, 1, 1)),
        (5, "Ed", "ed@example.test", "Oak", date(2023, 1, 1)),
    ],
    PRODUCTS: [
        (10, "Atlas", "Books", Decimal("20.00")),
        (11, "Dice", "Games", Decimal("10.00")),
        (12, "Nails", "Tools & DIY", Decimal("2.50")),
    ],
    ORDERS: [
        (100, 1, date(2024, 1, 10), "completed"),
        (101, 1, date(2024, 2, 1), "shipped"),
        (102, 2, date(2024, 2, 1), "processing"),
        (103, 3, date(2024, 2, 2), "cancelled"),
        (104, 4, date(2024, 2, 2), "completed"),
        (105, 4, date(2024, 2, 3), "completed"),
        (106, 1, date(2024, 2, 3), "completed"),
    ],
    ORDER_ITEMS: [
        (1, 100, 10, 1),
        (2, 100, 11, 1),
        (3, 101, 12, 4),
        (4, 102, 11, 2),
        (5, 102, 10, 1),
        (6, 103, 10, 5),
        (7, 104, 12, 100),
        (8, 104, 10, 101),
        (9, 105, 11, 101),
        (10, 106, 11, 3),
    ],
}

# Computed by hand. Bo's categories tie; Di's quantity of 100 is included and those of 101 are excluded.
SMALL_SHOP_SUMMARY = [
    (1, "Ada", 3, 70.0, 70 / 3, "Games"),
    (2, "O'Neil, Bo", 1, 40.0, 40.0, "Books"),
    (4, "Di", 1, 250.0, 250.0, "Tools & DIY"),
]

EDGE_CASE_NAMES = (
    "",
    " ",
    "NULL",
    " padded ",
    "Last, First",
    'the "Boss"',
    '"',
    "back\\slash\\",
    "two\nlines",
    "windows\r\nline",
    "return\r",
    '\n"\n\n',
    "# hash",
    "Zoë 🛒 Zoë",
    "Ёж",
)

# Dirty values that replace the original values in raw tables, by column type.
_DIRTY_STRINGS = (
    "",
    " ",
    "x" * 20,
    "x" * 21,
    "🛒" * 50,
    "🛒" * 51,
    "é" * 101,
    "y" * 151,
)
_DIRTY_VALUES_BY_TYPE = {
    "date": (
        " 2024-02-29 ",
        "2023-02-29",
        "2024-1-5",
        "2024-12",
        "0000-01-01",
        "2024-01-05\n",
        "",
    ),
    "int": (
        "+3",
        " 2 ",
        "007",
        "0",
        "-4",
        "2.0",
        "2147483648",
        "-2147483648",
        "٣",
        "\t1",
        "1e2",
    ),
    "decimal(10,2)": (
        "0.004",
        "0.005",
        "-1",
        "+7.125",
        ".5",
        "5.",
        "NaN",
        "99999999.995",
        "1e2",
    ),
    "string": (
        *_DIRTY_STRINGS,
        "Cancelled",
        " shipped ",
        "canceled",
        "a0@example.test",
    ),
    "bigint": (1, 2, 9_000_000_000),
}


def create_arrow_table(rows: Rows, schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_dataframe(
    spark: SparkSession, rows: Rows, schema: StructType | str
) -> DataFrame:
    schema = to_struct_type(schema)
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_tables(folder: Path, tables: Mapping[Table, Rows]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(
            create_arrow_table(rows, table.schema), folder / f"{table.name}.parquet"
        )
    return str(folder)


def awkward(refunds: bool = False, seed: int = 7) -> dict[Table, Rows]:
    """Generate a dataset with ties, orphans, boundary values and hot keys covering a third of a table.

    With ``refunds``, negative quantities leave some totals at or below zero.
    """
    rng = random.Random(seed)
    tables = {
        CUSTOMERS: _generate_customers(rng),
        PRODUCTS: _generate_products(rng),
        ORDERS: _orders(rng),
        ORDER_ITEMS: _items(rng, refunds),
    }
    raw_tables = {
        table.raw: _generate_dirty_rows(rng, table, rows)
        for table, rows in tables.items()
    }
    log_tables = {
        ORDER_CHANGES: _generate_order_changes(rng),
        RUN_LEDGER: _runs(rng),
        SIGNUP_LINES: _generate_signups(rng),
    }
    return {
        table: rng.sample(rows, len(rows))
        for table, rows in {**tables, **raw_tables, **log_tables}.items()
    }


def _generate_skewed_id(rng: random.Random, max_id: int) -> int:
    return 1 if rng.random() < 1 / 3 else rng.randint(2, max_id)


def _generate_date(rng: random.Random) -> date:
    boundary_dates = (
        "1970-01-01",
        "2000-01-01",
        "2000-01-02",
        "2024-09-30",
        "2024-11-30",
        "2024-12-31",
    )
    random_value = rng.random()
    if random_value < 0.1:
        return date.fromisoformat(rng.choice(boundary_dates))
    return date(2025, 1, 20) - timedelta(
        rng.randrange(120 if random_value < 0.6 else 800)
    )


def _generate_timestamp(rng: random.Random) -> datetime:
    """Generate a timestamp around a DST transition, usually on a 30-minute boundary."""
    dst_date = rng.choice([datetime(2024, 3, 10), *[datetime(2024, 11, 3)] * 3])
    offset_days = rng.choice((0, 0, 0, 1, 3, 4, 28))
    return dst_date + timedelta(
        offset_days, minutes=30 * rng.randrange(9), microseconds=rng.random() < 0.1
    )


def _generate_customers(rng: random.Random) -> Rows:
    cities = (None, "", " ", "Ørby", "ØRBY ", " ørby", "Elm", "elm", "Ash, Upper")
    email_templates = (
        "a{}@example.test",
        " A{}+tag@Example.test",
        "a{}@example+x.test",
        "b{}+no-at",
        " ",
    )
    return [
        (
            customer_id,
            rng.choice((*EDGE_CASE_NAMES, "Kim Lee", " KIM LEE")),
            rng.choice(email_templates).format(rng.randrange(30)),
            rng.choice(cities),
            date(2023, 1, 31) + timedelta(45 * rng.randrange(12)),
        )
        for customer_id in range(1, 81)
        if customer_id % 17
    ]


def _generate_products(rng: random.Random) -> Rows:
    # The last two categories sort differently by code point than by UTF-16 code unit.
    categories = ("Audio", "audio", "Audio ", "Épicerie", "", "Ａ", "🛒")
    prices = ("0.10", "5.00", "5.00", "10.00", "19.99")
    return [
        (
            product_id,
            rng.choice(EDGE_CASE_NAMES),
            rng.choice(categories),
            Decimal(rng.choice(prices)),
        )
        for product_id in range(1, 21)
        if product_id != 13
    ] + [(99, "Island", "Audio", Decimal("99999999.99"))]


def _orders(rng: random.Random) -> Rows:
    statuses = (*ORDER_STATUSES, "completed", "completed", "Cancelled")
    orders = [
        (n, _generate_skewed_id(rng, 70), _generate_date(rng), rng.choice(statuses))
        for n in range(2, 301)
    ]
    duplicate_orders = [
        (n, 5, date(2024, 12, 2), "shipped") for n in (1, 401, 402, 403, 404)
    ]
    return [order for order in orders if order[0] % 29] + duplicate_orders


def _items(rng: random.Random, refunds: bool) -> Rows:
    quantities = (1, 1, 1, 1, 2, 2, 2, 5, 20, 101, 2_000_000_000) + (
        0,
        -1,
        -2,
        -20,
    ) * refunds
    lines = [
        (
            _generate_skewed_id(rng, 290),
            _generate_skewed_id(rng, 16),
            rng.choice(quantities),
        )
        for _ in range(2400)
    ]
    lines += [(order_id, 2, 100) for order_id in (401, 402, 403, 403, 404, 404)]
    lines += [(order_id, 99, 2**31 - 1) for order_id in range(2, 290)]
    return [(item_id, *line) for item_id, line in enumerate(lines, start=1)]


def _generate_order_changes(rng: random.Random) -> Rows:
    changes = []
    for change_id in range(1, 601):
        operation = rng.choice(
            ("insert", "insert", "update", "update", "update", "delete")
        )
        values = (
            _generate_skewed_id(rng, 70),
            _generate_date(rng),
            rng.choice(ORDER_STATUSES),
        )
        values = [
            None if operation == "delete" or rng.random() < 0.1 else value
            for value in values
        ]
        changes.append(
            (
                change_id,
                _generate_timestamp(rng),
                operation,
                _generate_skewed_id(rng, 320),
                *values,
            )
        )
    return changes + rng.choices(changes, k=60) + changes[:1] * 200


def _runs(rng: random.Random) -> Rows:
    start_times = [datetime(1999, 1, 1), *(_generate_timestamp(rng) for _ in range(30))]
    runs = [
        (
            start,
            start + timedelta(minutes=5),
            3,
            rng.choice(("success", "failed", "Success")),
        )
        for start in start_times
    ]
    return runs + runs[:5]


def _generate_signups(rng: random.Random) -> Rows:
    names = (
        "Kim",
        " Kim ",
        '"Lee, Kim"',
        '"a ""b"""',
        "a\\",
        '""',
        "",
        '"open',
        'a"b',
        '"a"b',
    )
    cities = (
        "Elm",
        "",
        '""',
        '"Ash, Upper"',
        "🛒" * 50,
        "🛒" * 51,
        "Elm,extra",
        '"two\nlines"',
    )
    dates = (
        "2024-02-29",
        "2024-02-29",
        " 2024-01-05 ",
        '"2024-01-05"',
        "2023-02-29",
        "",
    )
    lines = [
        "customer_name,email,city,registration_date",
        "",
        "Kim,a@example.test,2024-01-05",
    ]
    for _ in range(300):
        email = f"{rng.choice('aA')}{rng.randrange(40)}@example.test"
        lines.append(
            ",".join((rng.choice(names), email, rng.choice(cities), rng.choice(dates)))
        )
    lines.append('"' + 'long ""' * 20_000 + '",long@example.test,Elm,2024-01-05')
    return [(3 * i, "signups.csv", line) for i, line in enumerate(lines)]


def _generate_dirty_rows(rng: random.Random, table: Table, rows: Rows) -> Rows:
    def to_raw_value(value: object, data_type: str) -> object:
        random_value = rng.random()
        if random_value < 0.02 or value is None:
            return None
        if random_value < (
            0.03 if data_type == "bigint" else 0.08 if data_type == "string" else 0.25
        ):
            return rng.choice(_DIRTY_VALUES_BY_TYPE[data_type])
        return value if data_type == "bigint" else str(value)

    data_types = [field.type.simpleString() for field in table.fields]
    duplicate_rows = rng.choices(rows, k=len(rows) // 5)
    return [
        tuple(map(to_raw_value, row, data_types)) for row in [*rows, *duplicate_rows]
    ]
