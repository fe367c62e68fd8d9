"""Generators for small edge-case tables. All data, including corrupted text, is synthetic."""

from __future__ import annotations

import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DEAL_COLUMNS = (
    "deal_id line_no product_id account_no branch_code amount rate term_months deal_date is_open"
    " note reserve"
).split()
PRODUCT_COLUMNS = (
    "product_id product_name product_type price valid_from is_active".split()
)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_LINEAGE_FIELDS = {
    "row_id": pa.int64(),
    "extract_date": pa.date32(),
    "received_at": _TIMESTAMP_TYPE,
}
SCHEMAS = {
    "landing_files": {
        "file_id": pa.int64(),
        "table_name": pa.string(),
        "extract_date": pa.date32(),
        "arrived_at": _TIMESTAMP_TYPE,
        "file_bytes": pa.binary(),
    },
    "batch_tables": {"table_name": pa.string(), "sep": pa.string()},
    "deal_rows": _LINEAGE_FIELDS | dict.fromkeys(DEAL_COLUMNS, pa.string()),
    "product_rows": _LINEAGE_FIELDS | dict.fromkeys(PRODUCT_COLUMNS, pa.string()),
    "bulk_lines": {
        "bulk_id": pa.int64(),
        "line_seq": pa.int64(),
        "line_bytes": pa.binary(),
    },
    "charset_labels": {"file_id": pa.int64(), "charset_name": pa.string()},
    "column_labels": {
        "file_id": pa.int64(),
        "column_no": pa.int32(),
        "kind": pa.string(),
    },
}

INTEGERS = [
    "0",
    "7",
    "007",
    "-0",
    "+12",
    " 5 ",
    "\t8\f",
    "9007199254740993",
    "9007199254740992",
]
LONG_INTEGERS = [
    str(2**63 - 1),
    str(-(2**63)),
    str(2**63),
    str(2**200),
    "9" * 400,
    "0" * 30 + "1",
]
NUMBERS = ["1.5", ".5", "5.", "1e3", "-2E-2", "+Inf", "-infinity", " 0.1\v", "1e999"]
BOOLEANS = ["True", "TRUE", "true", "False", "FALSE", "false"]
WORDS = ["1,5", "1d", "0x1p3", "tRue", " true", "Ёлка"]
WORDS += ['a"b', '"', "a;b|c", "x\r\ny", "\n", "\xa05"]
NULL_LIKE_TOKENS = ["", "", "NA", "null", "#N/A N/A", "-nan", "na", " NA", " ", "Null"]
COLUMN_NAMES = [
    "a",
    "A",
    "a.1",
    "",
    "Имя",
    "ИМЯ",
    "b`c",
    "x y",
    "NA",
    "Unnamed: 1",
    "id",
    'q"',
    "n",
]
FUZZ_TOKENS = ['"', '"', '""', ",", ",", ";", " ", "\t", "\n", "\n", "\r\n", "\r"]
FUZZ_TOKENS += ["a", "1", "Я", "NA", "\\"]


def day(number: int) -> datetime.date:
    return datetime.date(2025, 3, 1) + datetime.timedelta(number)


def make_timestamp(day_offset: int, minutes: float = 0) -> datetime.datetime:
    midnight = datetime.datetime.combine(day(day_offset), datetime.time(), datetime.UTC)
    return midnight + datetime.timedelta(minutes=minutes)


def encode(text: str | bytes) -> bytes:
    """Encode text as Windows-1251, mapping U+FFFD to byte 0x98. Return bytes input unchanged."""
    if isinstance(text, bytes):
        return text
    return b"\x98".join(part.encode("cp1251") for part in text.split("\ufffd"))


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all tables to `folder` as Parquet and return its path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, fields in SCHEMAS.items():
        rows = [dict(zip(fields, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(fields)), folder / f"{name}.parquet"
        )
    return str(folder)


def copy_as_multi_file_tables(source_dir: str, folder: Path) -> str:
    """Copy a dataset to `folder`, splitting each table into a directory of three Parquet files."""
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir()
        rows_per_file = len(table) // 3 + 1
        for index in range(3):
            pq.write_table(
                table.slice(index * rows_per_file, rows_per_file),
                table_dir / f"{index}.parquet",
            )
    return str(folder)


def make_landing_rows(*files: tuple[str, int, str | bytes]) -> list[tuple]:
    """Build `landing_files` rows from (table name, day offset, content) tuples."""
    return [
        (
            file_id,
            table_name,
            day(day_offset),
            make_timestamp(day_offset),
            encode(content),
        )
        for file_id, (table_name, day_offset, content) in enumerate(files, 1)
    ]


def render_delimited_text(rng: random.Random, rows: list[list[str]], sep: str) -> str:
    """Render rows as delimited text with redundant quoting, blank lines and mixed line endings."""

    def format_cell(text):
        needs_quoting = text.startswith('"') or any(c in text for c in sep + "\r\n")
        return (
            '"' + text.replace('"', '""') + '"'
            if needs_quoting or rng.random() < 0.15
            else text
        )

    line_endings = ["\n"] * 6 + ["\r\n"] * 6 + ["\n\n", '\r\n""\r\n', '\n" \n"\n']
    text = "".join(
        sep.join(map(format_cell, row)) + rng.choice(line_endings) for row in rows
    )
    return text.rstrip("\r\n") if rng.random() < 0.2 else text


def generate_fuzz_text(rng: random.Random, n_tokens: int) -> str:
    return "".join(rng.choices(FUZZ_TOKENS, k=n_tokens))


def _generate_value_pool(rng):
    pools = [
        INTEGERS,
        INTEGERS + LONG_INTEGERS[:2],
        LONG_INTEGERS,
        NUMBERS + LONG_INTEGERS,
    ]
    base_values = rng.choice([*pools, NUMBERS, BOOLEANS, WORDS])
    return base_values * 4 + rng.choice(
        [[], [], NULL_LIKE_TOKENS[:6], NULL_LIKE_TOKENS, WORDS[:4]]
    )


def _generate_table_files(rng, table_name):
    columns = [
        (name, _generate_value_pool(rng))
        for name in rng.choices(COLUMN_NAMES, k=rng.randint(1, 5))
    ]
    rows = []
    for day_offset in sorted(rng.sample(range(8), rng.randint(1, 6))):
        if rng.random() < 0.4:
            position = rng.randrange(len(columns))
            columns[position] = (rng.choice(COLUMN_NAMES), columns[position][1])
        if rng.random() < 0.6:
            n_rows = rng.choice([0, 3, 8, 30])
            rows = [[rng.choice(pool) for _, pool in columns] for _ in range(n_rows)]
        sep = rng.choice(",;\t| :")
        header = [name for name, _ in columns]
        split_index = rng.randint(0, len(rows))
        for part in (rows[:split_index], rows[split_index:]):
            part = part + rng.choice(
                [[]] * 20 + [[header], [["7"]], [header + [""]], [["\ufffd"]]]
            )
            text = render_delimited_text(
                rng, [header, *part], sep if rng.random() < 0.95 else ","
            )
            yield from [(table_name, day_offset, text)] * rng.choice([1] * 9 + [2])


def _generate_deal_cells(rng):
    return [
        str(rng.randint(1, 25)),
        rng.choice("12"),
        rng.choice(["1", "1", "1", "2", "3", "4", "99"]),
        "4081781009991000431" + rng.choice("123"),
        rng.choice(["007", "120"]),
        rng.choice(["10.5", "-3", "1e3", "NA"]),
        rng.choice(["9,7", "12,5"]),
        rng.choice(["6", "12", ""]),
        rng.choice(["2024-02-29", "01.03.2024"]),
        rng.choice(BOOLEANS + [""]),
        rng.choice(WORDS + ['5" disk', "1,2,3\n4,5,6\n\n7", '"\n"']),
        "",
    ]


def _generate_product_cells(rng):
    return [
        rng.choice("112345"),
        rng.choice(["Вклад «Ёлка»", "Карта; 1 ", 'Счёт "Плюс"']),
        rng.choice(["Вклад", "вклад ", "Карта", "", "NULL"]),
        rng.choice(["1.5", "1.50", "2", "inf", ""]),
        "2025-01-01",
        rng.choice(BOOLEANS),
    ]


def _generate_landing_files(rng):
    files = [
        file for index in range(70) for file in _generate_table_files(rng, f"t{index}")
    ]
    files += [
        (f"junk{index}", 1, generate_fuzz_text(rng, index % 25)) for index in range(400)
    ]
    for day_offset in (1, 2, 4):
        for _ in range(2):
            deals = [DEAL_COLUMNS] + [_generate_deal_cells(rng) for _ in range(30)]
            files.append(
                ("deal_info", day_offset, render_delimited_text(rng, deals, ","))
            )
        products = [PRODUCT_COLUMNS] + [_generate_product_cells(rng) for _ in range(12)]
        files.append(
            ("product_info", day_offset + 1, render_delimited_text(rng, products, ";"))
        )
    files += [("deal_info", 2, ""), ("product_info", 3, 'product_id\n"1')]
    files += [
        ("Юникод", 1, "\ufeffкод\nИ😀\n".encode()),
        ("Юникод", 2, b"\xed\xa0\x80"),
    ]
    lines = [f"{index},x" for index in range(40)]
    for index, copied_lines in enumerate(
        [lines, lines, lines[:36], lines[:32], lines[:20], lines[:9]]
    ):
        files.append((f"copy{index}", 1, "\n".join(["k,v", *copied_lines])))
    delay_minutes = [0, 30, 60, 60.001, 95, 1439.9999, 1440, 3000, 6000]
    return [
        (
            index * 7,
            table_name,
            extract_date,
            arrived_at + datetime.timedelta(minutes=rng.choice(delay_minutes)),
            content,
        )
        for index, table_name, extract_date, arrived_at, content in make_landing_rows(
            *rng.sample(files, len(files))
        )
    ]


def _generate_snapshots(rng, make_cells, edge_case_values, n_rows):
    rows, snapshot = [], []
    for day_offset in (0, 1, 4, 5):
        snapshot = rng.sample(snapshot, len(snapshot) * 3 // 4) + [
            make_cells(rng) for _ in range(n_rows)
        ]
        for row in snapshot + snapshot[:3]:
            noisy_row = [
                rng.choice(edge_case_values) if rng.random() < 0.05 else cell
                for cell in row
            ]
            rows.append(
                (
                    len(rows),
                    day(day_offset),
                    make_timestamp(day_offset, rng.choice([0, 1, 9000])),
                    *noisy_row,
                )
            )
    return rng.sample(rows, len(rows))


def _generate_bulk_lines(rng):
    def generate_deals_text(sep):
        return render_delimited_text(
            rng, [DEAL_COLUMNS] + [_generate_deal_cells(rng) for _ in range(40)], sep
        )

    texts = [generate_deals_text(sep) for sep in ",;\t|"]
    texts += [
        generate_deals_text(",") + '\n"1\n' + "x\n" * 30,
        generate_deals_text(";") + "\n\ufffd",
        "\n \n",
        "a,b\n",
    ]
    rows = []
    for bulk_id, text in enumerate(texts):
        line_seq = rng.choice([-(2**62), -5000, 1])
        for line in encode(text).split(b"\n"):
            line_seq += rng.choice([1, 1, 400, 2000, 2**33])
            rows += [(bulk_id, line_seq, line)] * rng.choice([1, 1, 1, 2])
    return rng.sample(rows, len(rows))


def awkward_tables(folder: Path, seed: int = 1) -> str:
    """Write a dataset in which nearly every row is an edge case, and return its path."""
    rng = random.Random(seed)
    edge_case_values = [
        None,
        *NULL_LIKE_TOKENS,
        *INTEGERS,
        "1.0",
        "2,005",
        "-0.005",
        "1" * 17,
        "5.",
        "31.02.2024",
    ]
    edge_case_values += [
        "1899-12-31",
        "2024-2-3",
        "😀 é",
        "#x",
        "a\rb",
        "9999999999999999.995",
        "1e1",
    ]
    batch_table_names = [f"t{index}" for index in range(5, 80)] + [
        "deal_info",
        "DEAL_INFO",
    ]
    return write_tables(
        folder,
        landing_files=_generate_landing_files(rng),
        batch_tables=[
            (name, rng.choice([None, None, ";", ",", "", ";;", "a"]))
            for name in batch_table_names
        ],
        deal_rows=_generate_snapshots(rng, _generate_deal_cells, edge_case_values, 40),
        product_rows=_generate_snapshots(
            rng, _generate_product_cells, edge_case_values, 3
        ),
        bulk_lines=_generate_bulk_lines(rng),
    )
