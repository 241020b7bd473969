"""Generate a small marketplace dataset that covers data quality edge cases in extracts.

All data is synthetic, including the corrupted values and files. Ids come from small pools to
produce duplicate and conflicting keys. Each pool has one hot key with a third of the rows, and
extract dates are independent of file order.
"""

import random
from datetime import date, datetime, timedelta
from itertools import product

from martlet.functions.values import AMOUNT, INTEGER, MISSING_TOKENS, TIMESTAMP
from martlet.sources.catalog import ORDER_ITEMS, PURCHASED, REVIEWS, SOURCES, Source

EDGE_CASE_VALUES = {
    INTEGER: [
        "2.0",
        "02",
        "+3",
        " 4 ",
        "1e0",
        "0",
        "-1",
        "1.5",
        "1e30",
        "-inf",
        "1d",
        "１",
        "-",
    ],
    AMOUNT: [
        "0",
        "-7.505",
        "1.005",
        ".5",
        "12e1",
        "1e15",
        "9999999.99",
        "12,50",
        "inf",
        "free",
    ],
    TIMESTAMP: [
        "2023-09-03 00:30:00",
        "2023-04-01 23:30:00",
        "2023-02-30 00:00:00",
        "2023-05-03",
        "2023-05-03T11:05:13",
        "2023-05-03 24:00:00",
        "2023-05-03 11:05:13\n",
        "0000-01-01 00:00:00",
    ],
}
EXTREME_TIMESTAMPS = [
    "0001-01-01 00:00:00",
    "1970-01-01 00:00:00",
    "9999-12-31 23:59:59",
]
TEXT_POOLS = {
    "order_id": [f"o{n}" for n in range(90)] + ["O1", " o1", "Null"],
    "customer_id": [f"c{n}" for n in range(70)] + ["C1", "b3"],
    "customer_unique_id": [f"b{n}" for n in range(150)] + ["c2"],
    "product_id": [f"p{n}" for n in range(30)] + ["\uffee", "\U0001f600"],
    "seller_id": [f"s{n}" for n in range(16)] + ["s1 "],
    "product_category_name": [f"local{n}" for n in range(18)],
    "product_category_name_english": [f"english{n}" for n in range(25)],
    "customer_state": ["AA", "BB", "aa", "CC"],
    "seller_state": ["AA", "BB"],
    "order_status": [
        "delivered",
        "shipped",
        "canceled",
        "unavailable",
        "Canceled",
        "created",
    ],
    "payment_type": ["credit_card", "voucher", "Voucher"],
}
FREE_TEXT = [
    "plain",
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "crlf\r\nkept",
    "back\\",
    "é",
    "NA ",
]
ROW_COUNTS = {
    "customers": 170,
    "sellers": 40,
    "products": 110,
    "category_names": 50,
    "orders": 280,
    "order_items": 700,
    "payments": 220,
    "reviews": 220,
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {
        source.name: [
            {
                "row_pos": position,
                "extract_date": _random_extract_date(rng),
                **_random_row(rng, source),
            }
            for position in rng.sample(range(-(10**6), 10**12), ROW_COUNTS[source.name])
        ]
        for source in SOURCES
    }
    tables["csv_files"] = [
        {
            "file_no": file_no,
            "extract_date": _random_extract_date(rng),
            **_random_upload(rng),
        }
        for file_no in rng.sample(range(10**9), 150)
    ]
    # Add duplicate payments that differ only in row_pos.
    tables["payments"] += [
        row | {"row_pos": row["row_pos"] + 1} for row in tables["payments"][:30]
    ]
    return tables


def generate_csv_edge_cases(line_breaks: str) -> list[str]:
    """Return all strings of length 1 to 4 over characters that CSV parsers often special-case."""
    alphabet = 'a", \\#\t\0' + line_breaks
    return [
        "".join(chars)
        for size in range(1, 5)
        for chars in product(alphabet, repeat=size)
    ]


def _random_extract_date(rng: random.Random) -> date:
    return date(2023, 7, 1) + timedelta(days=rng.randint(-200, 120))


def _random_row(rng: random.Random, source: Source) -> dict[str, str | None]:
    return {column: _random_value(rng, source, column) for column in source.columns}


def _random_value(rng: random.Random, source: Source, column: str) -> str | None:
    column_type = source.columns[column]
    rand = rng.random()
    if rand < 0.08:
        return rng.choice([None, rng.choice(MISSING_TOKENS)])
    if column_type in EDGE_CASE_VALUES and rand < 0.22:
        return rng.choice(EDGE_CASE_VALUES[column_type])
    if column_type is INTEGER:
        return str(
            rng.randint(1, 60 if column == "order_item_id" and rand < 0.6 else 5)
        )
    if column_type is AMOUNT:
        return f"{rng.randint(1, 20000) / 100:.2f}"
    if column_type is TIMESTAMP:
        if rand < 0.26 and column != PURCHASED:
            return rng.choice(EXTREME_TIMESTAMPS)
        days = rng.choice([2, 30, 400])
        seconds = rng.randint(-days * 86400, days * 20000)
        return str(datetime(2023, 10, 1) + timedelta(seconds=seconds))
    pool = TEXT_POOLS.get(column, FREE_TEXT)
    return pool[0] if rand < 0.4 else rng.choice(pool)


def _random_upload(rng: random.Random) -> dict[str, str | None]:
    source = rng.choice([ORDER_ITEMS, REVIEWS])
    columns = rng.sample(list(source.columns), len(source.columns))
    columns += rng.sample(columns, rng.choice([0, 0, 1]))
    header = [_random_header_name(rng, column) for column in columns]
    lines = [header] + [
        [_random_value(rng, source, column) or "" for column in columns]
        for _ in range(rng.randint(0, 8))
    ]
    if rng.random() < 0.2:
        lines.append(rng.choice([lines[-1][:2], [*lines[-1], "surplus"], ['"']]))
    line_sep = rng.choice(["\n", "\r\n", "\n\n"])
    text = line_sep.join(
        ",".join(_format_csv_field(rng, value) for value in line) for line in lines
    )
    intact = [text, text + line_sep, "\ufeff" + text, line_sep + text]
    corrupted = [
        None,
        "",
        "\ufeff\r\n",
        text + ',"open',
        text + '\n"a"b',
        text[: len(text) // 2],
    ]
    return {
        "source_name": source.name if rng.random() < 0.95 else "other",
        "content": rng.choice(intact if rng.random() < 0.8 else corrupted),
    }


def _random_header_name(rng: random.Random, column: str) -> str:
    if column == "shipping_limit_date" and rng.random() < 0.4:
        return "shipping_date_limit"
    return column.upper() if rng.random() < 0.04 else column


def _format_csv_field(rng: random.Random, value: str) -> str:
    if any(char in value for char in ',"\n') or rng.random() < 0.1:
        return '"' + value.replace('"', '""') + '"'
    return value
