"""Raw tables covering the edge cases that upstream feeds are allowed to send.

All data is synthetic, including the deliberately malformed CSV text. Keys are low-cardinality and
skewed, timestamps include ties and every boundary the jobs use, and any source column may be null.
"""

import random
from datetime import datetime, timedelta

from payweave.feeds import FEEDS

_EDGE_CASE_IDS = [
    None,
    "",
    "NA",
    " A1",
    "a1",
    "A1 ",
    "Ä1",
    "ä1",
    "\U0001f600",
    "Ａ",
    "#A",
    "A,1",
]
_ACCOUNTS = [f"A{index}" for index in range(40)]
_FLAGS = [
    "0",
    "0",
    "0",
    "1",
    "2",
    " 1",
    "2.0",
    "02",
    "1e0",
    "+1",
    "-0",
    "1.",
    ".2e1",
    None,
    "",
]
_INVALID_FLAGS = [
    "3",
    "-1",
    "1.5",
    "high",
    "N/A",
    "1d",
    "\t1",
    "1\n",
    "NaN",
    "1e999",
    "0x1",
    "١",
]
_FRAUD_TYPES = ["mule_transfer"] * 3 + [
    "push_scam",
    "Push_Scam",
    "push_scam ",
    "überweisung",
    "",
    None,
]
_REFERENCES = [
    *(
        None,
        "",
        "N/A",
        "rent",
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        "back\\slash",
        '\\"',
    ),
    *("two\nlines", "two\r\nlines", "tab\there", "家賃", "x" * 5000),
]
_AMOUNTS = [
    100.0,
    90.0,
    89.99,
    95.0,
    100.01,
    105.0,
    111.11,
    111.12,
    81.0,
    12.35,
    2500.0,
]
_EDGE_CASE_AMOUNTS = [
    None,
    0.0,
    -5.5,
    1.2e7,
    1e-4,
    0.1 + 0.2,
    float("nan"),
    float("inf"),
    -float("inf"),
]
_BASE_TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        *(
            "2025-01-01",
            "2025-02-03 06:00",
            "2025-03-02",
            "2025-03-09 02:30",
            "2025-04-01",
        ),
        *(
            "2025-05-01",
            "2025-05-02",
            "2025-05-15",
            "2025-06-01",
            "2025-06-30 20:00",
            "2025-07-01",
        ),
    )
]
_OFFSETS = [
    *(timedelta(minutes=minutes) for minutes in (0, 0, 0, 15, 29, 30, 60)),
    *(timedelta(days=days) for days in (1, 2, 3, 7, 30, 60)),
]
_VALID_FIELDS = {
    "amount": ["10", "-2.5", " 3e2 ", ".5", "7.", "NaN", ""],
    "time": [
        "2025-03-09 02:30:00",
        "2025-01-02",
        "2024-02-29 23:59:59.000001",
        "NA",
        "",
    ],
    "text": [
        *("A1", "A2", "A3", "P1", " A1"),
        *('"A1"', '"a,""b"""', '"two\nlines"', '""', "null", "\\"),
    ],
    "risk_flag": ["0", "1", '"2"', "1.0", "9", "high", ""],
}
_INVALID_FIELDS = {
    "amount": ["12,5", "1d", "inf", "ten", " "],
    "time": [
        *(
            "2025-02-30",
            "2025-1-2",
            "2025-01-02T03:04:05",
            "2025-01-02 24:00:00",
            "0000-01-01",
        ),
        *(
            "02/03/2025 04:05:06",
            "02/03/2025 04:05:06",
            "31/02/2025 00:00:00",
            "02/03/2025",
        ),
    ],
    "text": ['"open', 'in"side', '"a"b', "a,b"],
    "risk_flag": ['"', "1,"],
}


def generate_edge_case_tables(
    seed: int = 0, num_payments: int = 1500
) -> dict[str, list[tuple]]:
    """Generate rows for all raw tables, keyed by table name."""
    rng = random.Random(seed)

    def random_account_id(hot_key: str = "A0") -> str | None:
        draw = rng.random()
        return (
            hot_key
            if draw < 0.3
            else rng.choice(_EDGE_CASE_IDS if draw < 0.4 else _ACCOUNTS)
        )

    def random_payment_id() -> str | None:
        draw = rng.random()
        if draw < 0.1:
            return rng.choice([None, "", "NA", "P0", "P0", "P0", " P1", "p2"])
        return f"P{rng.randrange(2 * num_payments)}"

    def random_timestamp() -> datetime:
        jitter = timedelta(microseconds=rng.choice([0, 0, 0, 0, 1, -1, 250_000]))
        return (
            rng.choice(_BASE_TIMESTAMPS)
            + rng.choice([1, -1]) * rng.choice(_OFFSETS)
            + jitter
        )

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def random_opening_date() -> datetime | None:
        return rng.choice(
            [
                None,
                datetime(1970, 1, 1),
                *_BASE_TIMESTAMPS[:1] * 4,
                *_BASE_TIMESTAMPS[3:5],
            ]
        )

    def random_risk_flag(account_id: str | None) -> str | None:
        is_low_risk = account_id in _ACCOUNTS[8:]
        return rng.choice(
            _INVALID_FLAGS + ["0", "1"] if is_low_risk else _FLAGS + _INVALID_FLAGS
        )

    def random_payment(seq: int) -> tuple:
        amount = rng.choice(_EDGE_CASE_AMOUNTS if rng.random() < 0.15 else _AMOUNTS)
        string_fields = (
            random_payment_id(),
            random_account_id(),
            random_account_id(rng.choice(["A0", "A1"])),
            rng.choice(_REFERENCES),
        )
        return (
            seq,
            *string_fields,
            amount,
            maybe_null(random_timestamp()),
            rng.randrange(0, 60, 3),
            random_timestamp(),
        )

    snapshot_times = [_BASE_TIMESTAMPS[index] for index in (1, 3, 5, 7, 9, 10)]
    return {
        "payments": [
            random_payment(seq)
            for seq in rng.sample(range(-50, 10 * num_payments), num_payments)
        ],
        "accounts": [
            (line_no, random_account_id(), random_opening_date())
            for line_no in rng.sample(range(500), 70)
        ],
        "account_snapshots": [
            (
                line_no,
                random_account_id(),
                random_opening_date(),
                rng.choice(snapshot_times),
            )
            for line_no in rng.sample(range(5000), 500)
        ],
        "risk_feed": [
            (key, random_risk_flag(key))
            for key in (random_account_id() for _ in range(90))
        ],
        "risk_batches": [
            (key, random_risk_flag(key), rng.randrange(9), random_timestamp())
            for key in (random_account_id() for _ in range(250))
        ],
        "fraud_reports": [
            (key, rng.choice(_FRAUD_TYPES), reported_date, random_timestamp())
            for key in (random_payment_id() for _ in range(num_payments // 10))
            for reported_date in rng.choices(
                [maybe_null(random_timestamp()), maybe_null(random_timestamp())],
                k=rng.randrange(1, 4),
            )
        ],
        **_generate_landing_tables(rng),
    }


def _generate_landing_tables(rng: random.Random) -> dict[str, list[tuple]]:
    file_names = ["a.csv", "external_risk_feed.csv", "risk_feed_batch_1.csv.tmp"]
    batch_file_names = [
        "risk_feed_batch_.csv",
        "risk_feed_batch_1.csv",
        "RISK_FEED_BATCH_1.CSV",
    ]
    files = []
    lines_by_file = {1000: ["a line,without a file", ""]}
    for file_id in rng.sample(range(200), 90):
        feed = rng.choice(FEEDS)
        folder = rng.choice(["north", "south", "east"])
        columns = list(feed.columns)
        header_variant = rng.randrange(12)
        if header_variant == 0:
            rng.shuffle(columns)
        elif header_variant == 1:
            columns.insert(
                rng.randrange(len(columns)),
                rng.choice(["amount", "extra", "", columns[-1]]),
            )
        elif header_variant == 2:
            columns.pop(rng.randrange(len(columns)))
        header = {
            3: ",".join(columns).upper(),
            4: ",".join(columns) + "_v2",
            5: ",".join(f'"{column}"' for column in columns),
            6: rng.choice([None, "", '"' + ",".join(columns)]),
        }.get(header_variant, ",".join(columns))
        error_rate = rng.choice([0, 0, 0.15])
        lines = [
            _generate_csv_line(rng, columns, error_rate)
            for _ in range(rng.choice([0, 3, 8, 60]))
        ]
        feed_name = feed.name if rng.random() < 0.95 else "cards"
        if files and rng.random() < 0.15:
            original_file_id, _, _, feed_name, header, _ = rng.choice(files)
            lines = ["", *lines_by_file[original_file_id]][:: rng.choice([1, 1, -1])]
        file_name = rng.choice(
            file_names + (batch_file_names if folder != "east" else [])
        )
        files.append(
            (
                file_id,
                folder,
                file_name,
                feed_name,
                header,
                rng.choice(_BASE_TIMESTAMPS[:3]),
            )
        )
        lines_by_file[file_id] = lines
    file_lines = [
        (file_id, text) for file_id, lines in lines_by_file.items() for text in lines
    ]
    lines = [(3 * index, *line) for index, line in enumerate(file_lines)]
    rng.shuffle(lines)
    return {"landing_files": files, "landing_lines": lines}


def _generate_csv_line(
    rng: random.Random, columns: list[str], error_rate: float
) -> str | None:
    if rng.random() < 0.05:
        return rng.choice([None, ""])

    def random_field(column: str) -> str:
        field_type = "time" if column.endswith(("date", "timestamp")) else column
        values_by_type = _INVALID_FIELDS if rng.random() < error_rate else _VALID_FIELDS
        return rng.choice(values_by_type.get(field_type, values_by_type["text"]))

    return ",".join(map(random_field, columns))
