"""Slow, obvious, single-machine versions of what the jobs compute, to test them against."""

import re
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import pyarrow.parquet as pq

from martlet.functions.values import AMOUNT, INTEGER, MISSING_TOKENS, TEXT, TIMESTAMP
from martlet.sources.catalog import ORDER_ITEMS, Source

REQUIRED_HEADERS = {
    "reviews": {"order_id", "review_score"},
    "order_items": {
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    },
}


def _parse_number(text: str | None) -> Decimal | None:
    if text and re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text, re.ASCII
    ):
        return Decimal(text.strip())
    return None


def text_value(text: str | None) -> str | None:
    return None if text in MISSING_TOKENS else text


def integer_value(text: str | None) -> int | None:
    number = _parse_number(text)
    if (
        number is None
        or not -(2**63) <= number < 2**63
        or number != number.to_integral_value()
    ):
        return None
    return int(number)


def amount_value(text: str | None) -> Decimal | None:
    number = _parse_number(text)
    if number is None or number.copy_abs() >= Decimal("9999999999.995"):
        return None
    return number.quantize(Decimal("0.01"), ROUND_HALF_UP) + 0


def time_value(text: str | None) -> datetime | None:
    if not text or not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text, re.ASCII):
        return None
    try:
        return datetime(*map(int, re.findall(r"\d+", text)))
    except ValueError:
        return None


PARSERS = {
    TEXT: text_value,
    INTEGER: integer_value,
    AMOUNT: amount_value,
    TIMESTAMP: time_value,
}


def parse_csv(content: str) -> list[list[str]] | None:
    """The records of a file, one character at a time; None if its quoting is broken."""
    text = content.removeprefix("\ufeff")
    records = []
    fields = []
    field = ""
    state = "start"
    for place, char in enumerate(text + "\n"):
        if state == "quoted":
            state, field = ("closed", field) if char == '"' else (state, field + char)
        elif char == '"' and state in ("start", "closed"):
            state, field = "quoted", field + ('"' if state == "closed" else "")
        elif char == "\r" and text[place + 1 : place + 2] == "\n":
            continue
        elif char == ",":
            fields = [*fields, field]
            field = ""
            state = "start"
        elif char == "\n":
            if fields or state != "start":
                records.append([*fields, field])
            fields, field, state = [], "", "start"
        elif state == "closed":
            return None
        else:
            state, field = "bare", field + char
    return None if state == "quoted" else records


def _normalize_header(records: list[list[str]]) -> list[str]:
    header = records[0]
    if "shipping_limit_date" in header:
        return header
    return [
        name.replace("shipping_date_limit", "shipping_limit_date") for name in header
    ]


def upload_verdict(upload: dict) -> dict:
    records = parse_csv(upload["content"] or "")
    absent = set()
    if not records:
        status = "broken_quoting" if records is None else "empty"
    elif absent := REQUIRED_HEADERS.get(upload["source_name"], set()) - set(
        _normalize_header(records)
    ):
        status = "missing_columns"
    else:
        status = "long_record" if max(map(len, records)) > len(records[0]) else "ok"
    return {
        "file_no": upload["file_no"],
        "source_name": upload["source_name"],
        "status": status,
        "absent_columns": ",".join(sorted(absent)) or None,
        "record_count": len(records) - 1 if status == "ok" else None,
    }


def uploads_in(folder: str) -> list[dict]:
    return (
        pq.read_table(f"{folder}/raw_csv_files.parquet").sort_by("file_no").to_pylist()
    )


def read_uploaded_records(folder: str, source: Source) -> list[dict]:
    rows = []
    for upload in uploads_in(folder):
        if (
            upload["source_name"] == source.name
            and upload_verdict(upload)["status"] == "ok"
        ):
            records = parse_csv(upload["content"])
            header = _normalize_header(records)
            for number, record in enumerate(records[1:], start=1):
                leftmost = dict(reversed(list(zip(header, record))))
                values = {
                    name: PARSERS[kind](leftmost.get(name))
                    for name, kind in source.columns.items()
                }
                rows.append(
                    {"file_no": upload["file_no"], "record_no": number, **values}
                )
    return rows


def count_frequent_pairs(baskets: Iterable[set]) -> dict[tuple, int]:
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    return {pair: count for pair, count in counts.items() if count >= 2}


def group_by_key(pairs: Iterable[tuple[Hashable, Hashable]]) -> dict[Hashable, set]:
    """The second values by first value, without the pairs that hold a None."""
    groups = defaultdict(set)
    for key, value in pairs:
        if key is not None and value is not None:
            groups[key].add(value)
    return dict(groups)


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """For each node, all nodes connected to it."""
    found = {node: {node} for node in nodes}
    for one, other in edges:
        small, large = sorted((found[one], found[other]), key=len)
        if small is not large:
            large |= small
            found.update(dict.fromkeys(small, large))
    return found


def page_rank(
    weights: dict[tuple, int], iterations: int
) -> dict[Hashable, tuple[int, float]]:
    arcs = weights | {(other, one): weight for (one, other), weight in weights.items()}
    strength = Counter()
    for (node, _), weight in arcs.items():
        strength[node] += weight
    scores = {node: 1 / len(strength) for node in strength}
    for _ in range(iterations):
        previous, scores = scores, {node: 0.15 / len(strength) for node in strength}
        for (node, neighbour), weight in arcs.items():
            scores[neighbour] += 0.85 * previous[node] * weight / strength[node]
    return {node: (strength[node], scores[node]) for node in strength}


def get_first_uploaded_items(folder: str) -> list[dict]:
    first = {}
    for record in read_uploaded_records(folder, ORDER_ITEMS):
        key = (record["order_id"], record["order_item_id"])
        if None not in key:
            first.setdefault(
                key, {name: record[name] for name in (*ORDER_ITEMS.columns, "file_no")}
            )
    return list(first.values())


def get_rejected_uploads(folder: str, source_name: str) -> list[int]:
    return sorted(
        upload["file_no"]
        for upload in uploads_in(folder)
        if upload["source_name"] == source_name
        and upload_verdict(upload)["status"] != "ok"
    )
