"""Small synthetic test tables covering edge cases and frequent key collisions.

The data is skewed: one item has a third of the rows. Timestamps tie and fall on query boundaries,
and any value may be null, padded with whitespace, inconsistently cased or duplicated.
"""

import random
from datetime import datetime, timedelta

from tests.builders import encode, january, store

ITEM_NUMBERS = [
    f"V00{digit}{suffix}"
    for digit in "0128"
    for suffix in ("1", "2x", "3É", "4'S", "5", "6")
]
EDGE_CASE_ITEM_NUMBERS = [
    None,
    "",
    "  ",
    "V00",
    "V001",
    " V0011",
    "V0011\N{NO-BREAK SPACE}",
    "V0011\t",
    "7",
]
HISTORY_TIMES = [
    datetime(2020, 12, 30),
    datetime(2023, 6, 30, 23, 59, 59, 999999),
    datetime(2023, 7, 1),
    datetime(2023, 11, 6, 9),
    datetime(2023, 12, 1),
    datetime(2023, 12, 4, 12),
    datetime(2024, 1, 1),
    datetime(2024, 1, 26),
    datetime(2024, 1, 26, 8),
]
FEED_TIMES = [
    datetime(2023, 11, 1),
    *HISTORY_TIMES[3:],
    january(27, 5),
    january(28),
    january(29),
]
CATALOG_DATES = [
    *(
        None,
        "",
        "  ",
        "\t",
        "pending",
        "2023-02-30",
        "2024-02-29",
        " 2023-05-01 ",
        "2023/06/07",
    ),
    *("2023-06/07", "2023-6-7", "06-07-2023", "13-01-2023", "06-07-2023 23:59:59"),
    *("06-07-2023 24:00:00", "2023-06-07 10:00:00", "2023-06-07\n"),
]


def tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    return {
        "feed": _with_duplicates(rng, _generate_feed(rng)),
        "history": _with_duplicates(rng, _generate_history(rng)),
        "catalog": _with_duplicates(
            rng,
            [(_random_item_number(rng), date_str) for date_str in CATALOG_DATES * 2],
        ),
        "stores": [
            store(
                "Main & Dépôt",
                "V001",
                "V000",
                "V001",
                mail_to=" A@example.com,,a@example.com",
            ),
            store(
                "a/b: 1%",
                "V002",
                "v002",
                "V008",
                None,
                mail_cc="a@example.com , b@example.com",
            ),
            store("", "V000", "V00", mail_to=None),
            store("007", "ZZZZ", mail_to="c@example.com"),
            store("No routes", mail_to="d@example.com") | {"routes": None},
            store("Null route", "V002") | {"routes": [None, {"prefix": "V002"}]},
            store("Off", "V000", enabled=False),
            store("Undecided", "V001", enabled=None),
        ],
        **_generate_mail(rng),
    }


def _random_item_number(rng: random.Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(EDGE_CASE_ITEM_NUMBERS)
    item_number = ITEM_NUMBERS[0] if rng.random() < 0.35 else rng.choice(ITEM_NUMBERS)
    return rng.choice(
        [item_number] * 6
        + [item_number.lower(), item_number.upper(), f"{item_number}  "]
    )


def _with_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 6) + [rows[0]] * 5
    rng.shuffle(rows)
    return rows


def _generate_history(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(220):
        item_number = _random_item_number(rng) or ""
        prefix_len = rng.choice([4, 4, 4, 0, 2, 9])
        random_ts = datetime(2023, 10, 1) + timedelta(hours=rng.randrange(2_800))
        timestamp = rng.choice([None, random_ts, random_ts, random_ts, *HISTORY_TIMES])
        action = rng.choice(["A", "C", "C", "D", "D", "d ", " D", "a", "X", "", None])
        if not item_number.startswith(ITEM_NUMBERS[-7]):
            rows.append(
                (
                    item_number[:prefix_len] or None,
                    item_number[prefix_len:] or None,
                    timestamp,
                    action,
                )
            )
    return rows


def _generate_feed(rng: random.Random) -> list[dict]:
    prices = [None, 0.0, -1.0, 2.5, 2.5, 4.0, 7.25, 1e7]
    values_by_column = {
        "vendor_name": [None, "", "Acme", "Acme", " ACME ", "Bolt & Co", "Zed"],
        "item_name": [
            *(None, " ", "red hex bolt 4 mm", "Bolt, HEX, red: 4 mm", "red hex bolt 4"),
            *("red hex bolt 4 mm zinc", "<b>nut</b> &\nwasher ", "工業用 nut"),
        ],
        "mfr_name": [None, " ", "Forge", "forge ", "Forge", "Mill"],
        "part_number": [None, "", *(f"P{i}" for i in range(40)), "p1 ", *["P1"] * 20],
        "uom": [None, "EA", "EA", "ea ", "BX"],
        "vendor_part_number": [None, " ", *(f"P{i}" for i in range(300))],
        "sell_price": prices,
        "contract_number": [None, "C1", "C2"],
        "sin": [None, "S1", "S2"],
        "price_category": [None, "Standard"],
        "sched_price": prices,
        "cost_price": prices,
    }
    files = [
        (f"{rng.choice('aZé')} {i}.xlsx", rng.choice(FEED_TIMES)) for i in range(16)
    ]
    return [
        {column: rng.choice(values) for column, values in values_by_column.items()}
        | dict(
            item_number=_random_item_number(rng),
            source_file=filename,
            source_row=row_number,
            received_at=timestamp,
        )
        for filename, timestamp in files
        for row_number in range(2, 12)
    ]


def _generate_mail(rng: random.Random) -> dict[str, list]:
    # All payloads after the first six are intentionally malformed.
    payloads = [
        *(
            encode(b"\xfb\xff\xfe logo"),
            encode(b"\xfb\xff\xfe logo").rstrip("="),
            encode(b"abc"),
        ),
        *(encode(b"a"), encode(b"a").rstrip("="), encode(b"\xfb\xff\xfe logo")),
        *(None, "", "YQ=", "YWJjZ", "a+/b", "YQ==\n", "====", "é"),
    ]
    subjects = [
        "Item Updates",
        "FW: ITEM UPDATES today",
        "Item Updates",
        "Item  Updates",
        None,
    ]
    timestamps = [
        january(16, 8),
        january(17, 8, 59),
        january(19, 9),
        january(26),
        january(27, 3),
    ]
    filenames = [
        "update.xlsx",
        "update.xlsx",
        "Update.xlsx",
        "../up.xlsx",
        " ",
        "",
        None,
    ]
    messages, attachments = [], []
    for i in range(60):
        parts = [
            {
                "filename": rng.choice(filenames),
                "attachment_id": rng.choice(["a", "a", "b", "c", None]),
            }
            for _ in range(rng.randrange(4))
        ]
        mime_parts = rng.choice([parts, parts, [None, *parts], None])
        messages.append(
            (f"m{i}", rng.choice(timestamps), rng.choice(subjects), mime_parts)
        )
        attachments += [
            (f"m{i}", attachment_id, rng.choice(payloads)) for attachment_id in "ab"
        ]
    return {"messages": messages, "attachments": attachments}
