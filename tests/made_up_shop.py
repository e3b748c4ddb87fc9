"""A small synthetic shop dataset covering the edge cases that the jobs must handle.

The data is skewed: one product has a third of the reviews, and one user has reviewed every regular
product. Some IDs differ only in case or whitespace, and the exports contain deliberately malformed
lines.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starblend.sources.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

START = datetime(2023, 1, 1)
# The last two sort differently by code point and by UTF-16 code unit.
EDGE_CASE_IDS = ["", " ", "p1 ", "P1", "\N{REPLACEMENT CHARACTER}", "\N{GRINNING FACE}"]
USERS = [f"u{n}" for n in range(45)] + EDGE_CASE_IDS
PRODUCTS = [f"p{n}" for n in range(14)] + EDGE_CASE_IDS
EDGE_CASE_TEXTS = [
    "",
    "!!! 123",
    "Don't<br />BUY  it",
    " Hi There!\x1c\n",
    "caf\xe9 \N{LATIN CAPITAL LETTER I WITH DOT ABOVE}x I",
    "no\xa0break\x85next\x0bvertical\N{IDEOGRAPHIC SPACE}",
    "the THE a",
    "quiet \N{GRINNING FACE} " * 2000 + "lastword",
]
INVALID_LINES = [
    None,
    "",
    "  ",
    "[]",
    "null",
    "{}",
    "7",
    "words",
    '{"title": "cut o',
    "{'a': 1}",
]


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write rows to Parquet using the declared schema of the input table ``name``."""
    columns = TABLE_SCHEMAS[name]
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema), path
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables to ``data_dir``; omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def _make_review(rng: random.Random, user: str, product: str) -> tuple:
    rating = rng.choice([1.0, 1.0, 2.0, 3.0, 4.0, 5.0, 5.0, 5.0, 2.5, 3.5, 4.5])
    sentiment_words = (
        ["great", "sturdy", "lovely"] if rating >= 4 else ["broken", "leaky", "noisy"]
    )
    words = rng.choices(
        [*sentiment_words, *sentiment_words, "great", "noisy", "the", "filter", "door"],
        k=4,
    )
    text = (
        rng.choice(EDGE_CASE_TEXTS)
        if rng.random() < 0.1
        else " ".join(words).capitalize() + "!"
    )
    reviewed_at = (
        None if rng.random() < 0.1 else START + timedelta(days=rng.randrange(0, 120, 4))
    )
    return user, product, rating, text, reviewed_at


def _reviews(rng: random.Random) -> list[tuple]:
    rows = [
        _make_review(rng, rng.choice(USERS), rng.choice(PRODUCTS)) for _ in range(200)
    ]
    rows += [_make_review(rng, rng.choice(USERS), "p0") for _ in range(130)]
    rows += [_make_review(rng, "collector", product) for product in PRODUCTS]
    rows += [
        _make_review(rng, user, product)
        for user in ("ta", "tb", "tc")
        for product in PRODUCTS[:6]
    ]
    rows += [_make_review(rng, f"once{n}", rng.choice(PRODUCTS)) for n in range(20)]
    rows += [_make_review(rng, "islander", "island")] * 3 + [
        _make_review(rng, "u1", "rare")
    ]
    rows += [
        (None, "p1", 5.0, "fine", START),
        ("u1", None, 5.0, "fine", START),
        ("ghost", "p1", None, "fine", START),
        ("u1", "p1", math.nan, "fine", START),
        ("u1", "phantom", 5.0, None, START),
        ("u2", "p2", 0.0, "zero stars", START),
        ("u3", "p3", 7.0, "seven stars", START),
    ]
    rng.shuffle(rows)
    return [(3 * row_num, *row) for row_num, row in enumerate(rows, start=1)]


def _make_new_reviews(rng: random.Random) -> list[tuple]:
    users = USERS[:20] + [f"new{n}" for n in range(12)] + ["ghost", None]
    products = PRODUCTS[:10] + ["fresh0", "fresh1"]
    rows = [
        _make_review(rng, rng.choice(users), rng.choice(products)) for _ in range(90)
    ]
    rows.append(_make_review(rng, "stranger", "fresh2"))
    feed = [
        (9000 + n, *row, START + timedelta(days=20 + n)) for n, row in enumerate(rows)
    ]
    return feed + feed[:9]


def _make_catalog() -> list[tuple]:
    rows = [
        (p, f"Title {p}", ["Kitchen", "kitchen"][len(p) % 2], "Acme")
        for p in PRODUCTS[4:]
    ]
    return rows + [
        ("p0", "Zebra edition", "All", None),
        ("p0", ' A "best", seller\\\r\nsecond line ', None, "All"),
        ("p0", None, "Laundry", "Other"),
        ("p1", "", "Unknown", ""),
        ("p2", None, None, None),
        (None, "No id", "Kitchen", "Acme"),
        rows[0],
    ]


def _make_export_lines(records: list[dict]) -> list[tuple]:
    lines = [json.dumps(record) for record in records] + INVALID_LINES
    return [
        (line_no, f"export-{line_no % 2}.jsonl", line)
        for line_no, line in enumerate(lines, 1)
    ]


def write_edge_case_shop(data_dir: Path) -> str:
    """Write the synthetic shop tables and return their directory path."""
    rng = random.Random(7)
    review = {"user_id": "u1", "parent_asin": "", "rating": 4, "text": 'caf\xe9 "x"\n'}
    product = {
        "parent_asin": "p5",
        "title": " New ",
        "categories": ["b", "a"],
        "price": "None",
    }
    user_ids = [
        *USERS[:8],
        "",
        "collector",
        "islander",
        "once1",
        "once2",
        "ghost",
        "nobody",
        None,
    ]
    list_lengths = [None, 1, 3, 10, 0, -1, 11, 5, 5]
    requests = [
        (n, rng.choice(user_ids), rng.choice(list_lengths), START) for n in range(80)
    ]
    return write_tables(
        data_dir,
        reviews=_reviews(rng),
        new_reviews=_make_new_reviews(rng),
        product_meta=_make_catalog(),
        review_lines=_make_export_lines(
            [
                review,
                review,
                {"timestamp": 1688170699268, "unknown": {"rating": "x"}, **review},
                {**review, "rating": 2.5, "timestamp": -1},
                {**review, "rating": "five"},
                {**review, "rating": "4"},
                {**review, "timestamp": "last week"},
                {**review, "timestamp": 1.5},
                {**review, "text": None},
                {"User_ID": "u1", "rating": 1},
            ]
        ),
        meta_lines=_make_export_lines(
            [
                product,
                {**product, "title": "Newest", "categories": []},
                {**product, "title": None},
                {"parent_asin": "p6", "title": "Title p6"},
                {"parent_asin": "p2", "title": ""},
                {"title": "No id", "store": "Acme"},
            ]
        ),
        rec_requests=requests + requests[:6],
        candidate_pairs=[
            (
                rng.choice(user_ids),
                rng.choice([*PRODUCTS, "phantom", None]),
                rng.choice(["home", "home", "", None]),
            )
            for _ in range(500)
        ],
        stop_words=[("The",), ("a",), ("don't",), ("it",), ("i",)],
    )
