"""Generators for small test datasets that consist mostly of edge cases.

All values are synthetic, and the corrupted text is deliberate. Values are sampled from
low-cardinality sets so that ties, duplicates and boundary values occur often.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import JELLY, PUDDING, RICE_BALL, time_fields, record
from tillroll import FIELDS
from tillroll.sources.tables import TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

BARCODES = [
    "4900000000016",
    "49123456",
    "0200000000004",
    "4900000000017",
    "４９１２３４５６",
    "77",
]
VALID_NUMBERS = [
    "+2",
    "-1",
    "0",
    "-0",
    "0000000000003",
    "１２",
    "1２",
    "2147483647",
    "-2147483648",
]
INVALID_NUMBERS = ["2147483648", " 5", "5 ", "5.0", "1e2", "5:1", "٣", "－1", "-", "+"]
EDGE_CASE_VALUES = {
    "store_location": ["駅前\u3000", "\ufeff駅前", "#note"],
    "sale_year": ["24", "1899", "2100", "２０２４", "2024 "],
    "sale_month": ["5", "13", "0", "005", "2"],
    "sale_day": ["1", "30", "31", "32"],
    "is_holiday": ["2", " 1"],
    "sale_hour": ["8", "24", "０８", "0", "23"],
    "sale_minute": ["5", "60"],
    "sale_second": ["7", "60"],
    "buyer_sex": ["0", "３", "all"],
    "buyer_age": ["0", "5", "02"],
    "item_name": [
        *["a\u3000 \tb", "a b", "a\x0b\x0cb", " a b", "a b", "a b", " ", "\u3000"],
        *[
            '"a,b"',
            '"say ""hi"""',
            '"open',
            '"a"b',
            'in"side',
            "back\\",
            "a\t1\t2",
            "\x00",
        ],
        *["🍮", "ｱｲｽ", "アイス", "Ａb", "ab", "長" * 3000, "a\x85b c"],
    ],
    "unit_price": VALID_NUMBERS + INVALID_NUMBERS,
    "item_count": VALID_NUMBERS + INVALID_NUMBERS,
    "line_price": VALID_NUMBERS + INVALID_NUMBERS,
    "category": [
        f"{PUDDING} ",
        "ﾁﾙﾄﾞﾌﾟﾘﾝ",
        f'"{PUDDING}"',
        "a/b=c%20 [x]*",
        "..",
        "007",
    ],
}
FILE_NAMES = [
    "a.csv",
    "B.csv",
    "_hidden.csv",
    "売上 1+1%41[x].csv",
    "007",
    "copy.csv",
    "cut.csv",
]


def write_test_tables(output_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write every table as Parquet under `output_dir`. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_parquet(output_dir / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(output_dir)


def write_parquet(path: Path, table_name: str, rows: list[tuple]) -> None:
    columns = [column.split() for column in TABLE_SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    rows = [
        tuple(_random_record(rng, _random_timestamp(rng)).values()) for _ in range(2500)
    ]
    return write_test_tables(
        output_dir,
        receipt_rows=rows + rows[:60],
        receipt_text=_generate_archive_rows(rng),
        receipt_feed=_generate_feed_rows(rng),
        receipt_resends=_generate_resend_rows(rng),
        product_catalog=[
            (BARCODES[0], "プリン\u3000A", "M1", "101", PUDDING, 100),
            (BARCODES[1], None, None, None, JELLY, 80),
            (BARCODES[2], "c", "", "", "", 0),
            (BARCODES[3], "d", "M2", "900", None, None),
            ("", "blank", "M3", "900", RICE_BALL, 2147483647),
        ],
        report_requests=[
            (request_id, *request)
            for request_id, request in enumerate(
                [
                    *[
                        ("item", name, None)
                        for name in (PUDDING, PUDDING, RICE_BALL, "鉢植え")
                    ],
                    *[
                        ("item", name, "1")
                        for name in (*EDGE_CASE_VALUES["category"], "", None)
                    ],
                    *[
                        (name, JELLY, None)
                        for name in ("month", "hour", "sex", "Hour", None)
                    ],
                    *[("sex", PUDDING, flag) for flag in ("1", "0", "", "all")],
                    *[("age", JELLY, flag) for flag in ("2", "02", "7")],
                ]
            )
        ],
    )


def _random_timestamp(rng: random.Random) -> datetime:
    """Sample from time clusters with gaps. DST skips 02:00 on 2024-03-10 in the test time zone."""
    start = rng.choice(
        ["2023-03-01", "2023-12-25", "2024-02-25", "2024-03-08", "2024-11-28"]
    )
    offset = timedelta(days=rng.randrange(12), hours=rng.choice([0, 1, 2, 3, 8, 23]))
    return (
        datetime.fromisoformat(start) + offset + timedelta(minutes=rng.choice([0, 30]))
    )


def _random_record(
    rng: random.Random, sold_at: datetime, receipts: int = 900
) -> dict[str, str | None]:
    quantity = rng.choice([1, 1, 1, 2, -1])
    price = rng.choice([74, 75, 100, 100, 125, 126])
    row = record(
        **time_fields(sold_at),
        store_location=rng.choice(["駅前", "住宅地"]),
        receipt_id=f"{rng.randrange(receipts):04}",
        is_holiday=rng.choice("01"),
        buyer_sex=rng.choice("12"),
        buyer_age=rng.choice("1234"),
        item_name=rng.choice(["プリンA", "ゼリーB", "a b", "Z"]),
        jan_code=rng.choice(BARCODES[: 2 if sold_at.year == 2023 else None]),
        unit_price=str(price),
        item_count=str(quantity),
        line_price=str(quantity * price + rng.choice([0, 0, 0, -10, 10])),
        maker=rng.choice(["M1", "M2", "M\u3000 3"]),
        category=rng.choice([PUDDING, PUDDING, JELLY, RICE_BALL]),
    )
    for name in FIELDS:
        if rng.random() < (0.3 if name == "item_name" else 0.04):
            row[name] = rng.choice([None, "", *EDGE_CASE_VALUES.get(name, [])])
    return row


def _random_line(rng: random.Random, sold_at: datetime, receipts: int = 900) -> str:
    fields = [value or "" for value in _random_record(rng, sold_at, receipts).values()]
    full_line = ",".join(fields)
    malformed_lines = [
        *["", " ", ",", ",,,", "," * 25, ",".join(FIELDS), "," * 20 + "x"],
        *[
            full_line + ",,",
            full_line + ",extra\u3000 field",
            ",".join(fields[:19]) + ",,late",
        ],
        *[
            ",".join(fields[:count]) + "," * rng.randrange(4)
            for count in (5, 16, 17, 18, 19)
        ],
    ]
    return rng.choice(malformed_lines) if rng.random() < 0.2 else full_line


def _generate_archive_rows(rng: random.Random) -> list[tuple]:
    file_lines = {
        name: ["\ufeff" + ",".join(FIELDS)]
        + [_random_line(rng, _random_timestamp(rng)) for _ in range(n_lines)]
        for name, n_lines in zip(FILE_NAMES, (600, 300, 200, 100, 0))
    }
    file_lines |= {
        "copy.csv": file_lines["B.csv"][::-1],
        "cut.csv": file_lines["a.csv"][:70],
    }
    rows = [
        (name, line_index * 170 + (2**33 if line_index > 50 else 0), text)
        for name, lines in file_lines.items()
        for line_index, text in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def _generate_feed_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for message_id in range(2**40, 2**40 + 900):
        sold_at = datetime(2024, 3, 9, 20) + timedelta(minutes=30 * rng.randrange(30))
        lag_seconds = rng.choice(
            [0, 0, 0.5, -0.5, -90, 300, 300.9, 301, 7200, 7200.001, 200_000]
        )
        text = None if rng.random() < 0.02 else _random_line(rng, sold_at, receipts=40)
        rows.append((message_id, sold_at + timedelta(seconds=lag_seconds), text))
    rows += rng.choices(rows, k=200)
    return rng.sample(rows, len(rows))


def _generate_resend_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for resend_id in range(150):
        receipt_id = rng.choice([None, "", *(f"{n:04}" for n in range(860, 920))])
        lines = [
            _random_line(rng, _random_timestamp(rng)) for _ in range(rng.randrange(4))
        ]
        payload = rng.choice([lines, lines, lines, lines * 2, [*lines, None], None])
        rows.append(
            (resend_id, datetime(2025, 1, rng.choice([1, 2])), receipt_id, payload)
        )
    rows += rng.choices(rows, k=30)
    return rng.sample(rows, len(rows))
