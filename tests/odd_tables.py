"""Small input tables of edge cases: ties, hot keys, boundary timestamps, special numeric values and unusual strings.

All data here is synthetic, including the corrupt lines and messages.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa

from tests.making import (
    DELIVERED_ARROW_SCHEMA,
    TRANSACTION_ARROW_SCHEMA,
    Txn,
    assign_file_positions,
    to_parquet_bytes,
    utc,
)

TEXT = pa.string()
NUMBER = pa.int64()
INSTANT = pa.timestamp("us", "UTC")

LEGACY_ARROW_SCHEMA = pa.schema(
    {
        "transaction_id": NUMBER,
        "txn_type": TEXT,
        "amount": pa.decimal128(14, 2),
        "account_id": TEXT,
        "mcc_code": pa.int32(),
        "transaction_timestamp": TEXT,
        "narration": TEXT,
    }
)
SCHEMAS = {
    "raw_transactions": DELIVERED_ARROW_SCHEMA,
    "stored_transactions": TRANSACTION_ARROW_SCHEMA,
    "legacy_transactions": pa.schema(
        [*LEGACY_ARROW_SCHEMA, ("file_id", NUMBER), ("row_no", NUMBER)]
    ),
    "csv_lines": pa.schema({"file_name": TEXT, "line_no": NUMBER, "line_text": TEXT}),
    "landing_files": pa.schema(
        {
            "file_id": NUMBER,
            "file_path": TEXT,
            "size_bytes": NUMBER,
            "modified_at": INSTANT,
            "tail_magic": TEXT,
        }
    ),
    "queue_messages": pa.schema({"message_id": NUMBER, "payload": TEXT}),
}

# The last two strings sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "\\N",
    'a,"b"',
    "tab\there",
    "two\nlines",
    "\xe9",
    "e\N{COMBINING ACUTE ACCENT}",
    "Ａ",
    "😀",
]
TRANSACTION_IDS = [
    *EDGE_CASE_STRINGS,
    "T1",
    "t1 ",
    *(str(i) for i in range(8)),
    *(f"t{i}" for i in range(90)),
]
ACCOUNT_IDS = [f"a{i}" for i in range(40)]
CHANNELS = [
    None,
    "",
    "POS",
    "POS",
    "POS",
    "pos",
    " POS",
    "WEB",
    "WEB",
    "ATM",
    "café",
    "CAFÉ",
]
TXN_TYPES = [None, "", "DEBIT", "DEBIT", "DEBIT", "CREDIT", "CREDIT", "debit", "FEE"]
EDGE_CASE_AMOUNTS = [None, math.nan, 0.0, -0.0, -12.5, 0.03125, -0.03125, 2.0**40]
EDGE_CASE_TIMESTAMPS = [
    None,
    None,
    None,
    *map(
        utc,
        [
            "1969-12-31 23:59:59.5",
            "1970-01-01",
            "2023-12-31 23:59:59.999999",
            "2024-01-01",
            "2024-02-29 23:30",
        ],
    ),
    *map(
        utc,
        [
            "2024-05-31 23:59:59",
            "2024-06-01",
            "2024-06-30 23:59:59",
            "2024-07-01",
            "2025-01-01",
            "2099-12-31",
        ],
    ),
]
TIMESTAMP_STRINGS = [
    *(
        None,
        "",
        "  ",
        "soon",
        "2024-02-30",
        "2024-07-01 24:00:00",
        "2024-07-01 10:00",
        "01.07.2024",
        "2024-7-1",
    ),
    *(
        "2024-07-01",
        " 2024/08/15 ",
        "2024-08-15T00:00:00Z",
        "2024/09/01 01:02:03.5",
        "2024-09-01 01:00:00+02:00",
    ),
]
FILE_NAMES = [
    *(f"part_{i:04}.parquet" for i in range(10)),
    *(
        "part_0010a.parquet",
        "part_0010ab.parquet",
        "part_0010ba.parquet",
        "part_11.parquet",
        "copy of part.parquet",
    ),
    *(
        "part_0012.PARQUET",
        "part_0013.parquet.tmp",
        "notes.txt",
        '"quoted" é.parquet',
        "part_0014.parquet\n",
    ),
]
EDGE_CASE_CSV_LINES = [
    "",
    "transaction_id,account_id,transaction_timestamp,mcc_code,channel,amount,txn_type,counterparty_id",
    ",,,,,,,",
    '"","",,,"",,"",""',
    't1,a1,2024-07-01,5411,POS,NaN,DEBIT,"a,""b"" \\"',
    't2,a1,"2024-07-01","-7",POS,"1e3",DEBIT, c ',
    't3,a1,"",5411,POS,1,DEBIT,c',
    "t3,a1,2024-07-01,12.0,POS,1,DEBIT,c",
    "t3,a1,2024-07-01,9223372036854775808,POS,1,DEBIT,c",
    "t3,a1,2024-07-01,5411,POS,Infinity,DEBIT,c",
    "t3,a1,2024-07-01,5411,POS,1,DEBIT",
    "t3,a1,2024-07-01,5411,POS,1,DEBIT,c,",
    't3,a1,2024-07-01,5411,POS,1,DEBIT,"open',
    't3,a1,2024-07-01,5411,P"OS,1,DEBIT,c',
]
EDGE_CASE_PAYLOADS = [
    *(
        "",
        "null",
        "[]",
        "{}",
        "/in/part_0001.parquet",
        '{"type": "file", "path": "/in',
        '{"type": "File"}',
    ),
    *(
        '{"type": "file"}',
        '{"type": "file", "path": null}',
        '{"type": "file", "path": 7}',
    ),
    '{"type": "file", "path": "/nowhere.parquet"}',
]


def generate_txn(
    rng: Random, transaction_id: str | None, start_date: str = "2024-07-01"
) -> Txn:
    """Generate a random transaction. Timestamps and amounts often tie; amounts are binary fractions, so sums are exact."""

    def maybe_edge_case(default: object, edge_cases: Sequence) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.25 else default

    offset = timedelta(
        days=15 * rng.randrange(12),
        seconds=rng.choice([0, 0, 60, 121, 1921, 3722, 86400]),
    )
    return Txn(
        transaction_id,
        maybe_edge_case(
            rng.choice(["a0", *rng.choices(ACCOUNT_IDS, k=2)]), EDGE_CASE_STRINGS
        ),
        maybe_edge_case(utc(start_date) + offset, EDGE_CASE_TIMESTAMPS),
        maybe_edge_case(5411, [None, None, -1, *range(25)]),
        rng.choice(CHANNELS),
        maybe_edge_case(
            rng.choice([25.0, rng.randrange(1, 4000) / 4]), EDGE_CASE_AMOUNTS
        ),
        rng.choice(TXN_TYPES),
        maybe_edge_case(
            rng.choice(["c0", f"c{rng.randrange(300)}"]),
            [*EDGE_CASE_STRINGS, "C0", *ACCOUNT_IDS[:20]],
        ),
    )


def generate_skewed_files(
    rng: Random, file_ids: Sequence[int], rows: int, ids: Sequence = TRANSACTION_IDS
) -> list[list[Txn]]:
    """Generate rows for each file, with about a third of them sharing one hot key."""
    keys = [*ids, *["hot"] * (len(ids) // 2)]
    return [
        assign_file_positions(
            file_id, (generate_txn(rng, key) for key in rng.choices(keys, k=rows))
        )
        for file_id in file_ids
    ]


def generate_tables(seed: int) -> dict[str, list[Sequence]]:
    rng = Random(seed)
    files = _generate_file_listing(rng)
    file_ids = [file[0] for file in files]
    tables = {
        "landing_files": files,
        "raw_transactions": _generate_raw_transactions(rng, file_ids),
        "legacy_transactions": _generate_legacy_transactions(rng, file_ids[::4]),
        "stored_transactions": _generate_stored_transactions(rng),
        "csv_lines": _generate_csv_lines(rng),
        "queue_messages": _generate_messages(rng, [file[1] for file in files]),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def write(output_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write all six tables as Parquet. Any table missing from `tables` is written empty."""
    for name, schema in SCHEMAS.items():
        (output_dir / f"{name}.parquet").write_bytes(
            to_parquet_bytes(tables.get(name, []), schema)
        )
    return str(output_dir)


def _generate_file_listing(rng: Random) -> list[tuple]:
    return [
        (
            10 * index,
            rng.choice(["", "/in/", "/in/day=1/", "/in/région nord/"]) + name,
            rng.randrange(5000),
            utc("2024-10-01") + timedelta(days=8 * (index - 10)),
            rng.choice(["PAR1"] * 12 + ["par1", None]),
        )
        for index, name in enumerate(rng.sample(FILE_NAMES, len(FILE_NAMES)))
    ]


def _generate_raw_transactions(rng: Random, file_ids: Sequence[int]) -> list[Txn]:
    unlisted_file_id = 55
    first_file, *other_files = generate_skewed_files(
        rng, [*file_ids[1:-2], unlisted_file_id], rows=25
    )
    redelivered = assign_file_positions(
        file_ids[-2], [*reversed(first_file), first_file[0]]
    )
    overlapping = assign_file_positions(file_ids[-1], first_file[1:])
    null_timestamp_rows = [
        row._replace(
            transaction_id=f"undated{row.row_no % 3}",
            transaction_timestamp=None,
            row_no=100 + row.row_no,
        )
        for rows in other_files[::3]
        for row in rows[:4]
    ]
    rows = [
        *first_file,
        *redelivered,
        *overlapping,
        *null_timestamp_rows,
        *(row for file in other_files for row in file),
    ]
    return rows + rng.sample(rows, 30) + [other_files[0][0]] * 40


def _generate_legacy_transactions(rng: Random, file_ids: Sequence[int]) -> list[tuple]:
    rows = [
        (
            rng.choice([None, *range(-1, 12)]),
            rng.choice(TXN_TYPES),
            rng.choice([None, Decimal("19.25"), Decimal("-0.50")]),
            rng.choice([None, *ACCOUNT_IDS[:3]]),
            rng.choice([None, 5411, 3]),
            rng.choice(TIMESTAMP_STRINGS),
            rng.choice([None, "", "note"]),
            file_id,
            row_no,
        )
        for file_id in file_ids
        for row_no in range(12)
    ]
    return rows + rows[:5]


def _generate_stored_transactions(rng: Random) -> list[Txn]:
    keys = [*TRANSACTION_IDS[1:60], "hot", "undated0", *(f"s{i}" for i in range(700))]
    infinite_amount_txn = Txn(
        "boundless", "a7", utc("2024-03-03"), 77, "RARE", math.inf, "RARE", "c7"
    )
    return [
        infinite_amount_txn,
        *(generate_txn(rng, key, "2024-01-10") for key in keys),
    ]


def _generate_csv_lines(rng: Random) -> list[tuple]:
    def generate_line() -> str:
        key = rng.choice(["", " ", *TRANSACTION_IDS[-25:]])
        timestamp = rng.choice([None] * 5 + TIMESTAMP_STRINGS) or ""
        return f"{key},a1,{timestamp},{rng.randrange(30)},{rng.choice(CHANNELS) or ''},{rng.randrange(99)}.5,FEE,c1"

    return [
        (name, line_no, text)
        for name in ("/in/b.csv", "/in/a.csv", "/in/B.csv")
        for line_no, text in enumerate(
            [
                EDGE_CASE_CSV_LINES[1],
                *EDGE_CASE_CSV_LINES,
                *(generate_line() for _ in range(30)),
            ],
            start=1,
        )
    ]


def _generate_messages(rng: Random, paths: Sequence[str]) -> list[tuple]:
    queued_paths = rng.choices(paths[:15], k=40) + [paths[2]] * 20
    payloads = [
        *EDGE_CASE_PAYLOADS,
        *(
            json.dumps({"size": 1, "path": path, "type": "file"})
            for path in queued_paths
        ),
    ]
    return [
        (3 * index, payload)
        for index, payload in enumerate(rng.sample(payloads, len(payloads)))
    ]
