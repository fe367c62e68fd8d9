"""The reading rules in plain Python, one character at a time, to compare the jobs with.

It shares no code with the library.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property

WHITESPACE = " \t\n\r\f\v"
SEP_NAMES = {
    ",": "comma",
    "\t": "tab",
    ";": "semicolon",
    "|": "pipe",
    " ": "space",
    ":": "colon",
}
ERROR_TYPES = ["bad_byte", "bad_quote", "long_record", "empty", "mismatch"]
# The spellings of a missing value.
NULL_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]
BOOLEANS = {
    word: word.lower() == "true" for word in "True TRUE true False FALSE false".split()
}


@dataclass
class Record:
    text: str
    cells: list[str]
    bad_quote: bool
    first_line: int
    last_line: int

    @property
    def blank(self):
        return (
            len(self.cells) == 1
            and not self.cells[0].strip(WHITESPACE)
            and not self.bad_quote
        )


def first_line(text):
    return next(
        (line for line in re.findall(r"[^\n]*\n?", text) if line.strip(WHITESPACE)),
        None,
    )


def detect_delimiter(text):
    line = re.sub(r'"[^"]*"', "", first_line(text) or "")
    return next((sep for sep in SEP_NAMES if sep in line), None)


def read_cell(text, at, sep):
    """The cell that starts at an offset, whether its quotes are bad, and where it ends."""
    content = []
    quoted = text.startswith('"', at)
    bad = False
    if quoted:
        at += 1
        while at < len(text) and (text[at] != '"' or text.startswith('""', at)):
            content.append(text[at])
            at += 2 if text[at] == '"' else 1
        if at == len(text):
            return "".join(content), True, at
        at += 1
    while (
        at < len(text)
        and text[at] not in (sep, "\n")
        and not text.startswith("\r\n", at)
    ):
        content.append(text[at])
        at, bad = at + 1, quoted
    return "".join(content), bad, at


def read_records(text, sep):
    records, at, line = [], 0, 0
    while at < len(text):
        start, cells, bad = at, [], False
        while True:
            cell, bad_cell, at = read_cell(text, at, sep)
            cells.append(cell)
            bad |= bad_cell
            if at == len(text) or text[at] != sep:
                break
            at += 1
        last_line = line + text.count("\n", start, min(at, len(text) - 1))
        records.append(Record(text[start:at], cells, bad, line, last_line))
        at = at + (2 if text.startswith("\r\n", at) else 1)
        line = last_line + 1
    return records


def normalize_column_names(header):
    names = [cell or f"Unnamed: {position}" for position, cell in enumerate(header)]
    for position, name in enumerate(names):
        if name.lower() in [earlier.lower() for earlier in names[:position]]:
            taken = {other.lower() for other in names}
            free = next(
                n for n in range(1, 10_000) if f"{name}.{n}".lower() not in taken
            )
            names[position] = f"{name}.{free}"
    return names


def text_value(cell):
    return None if cell is None or cell in NULL_TOKENS else cell


def is_integer(value):
    return bool(re.fullmatch(r"[+-]?[0-9]+", value.strip(WHITESPACE)))


def is_number(value):
    number = r"[+-]?(inf|infinity|(\d+\.?\d*|\.\d+)(e[+-]?\d+)?)"
    return bool(re.fullmatch(number, value.strip(WHITESPACE), re.IGNORECASE | re.ASCII))


def read_as(cell, data_type):
    value = text_value(cell)
    if value is None or data_type == "string":
        return value
    if data_type == "bigint":
        return (
            int(value) if is_integer(value) and -(2**63) <= int(value) < 2**63 else None
        )
    if data_type == "double":
        return float(value) if is_number(value) else None
    return BOOLEANS.get(value)


def infer_type(column):
    present = [value for value in column if value is not None]
    if not present:
        return "double" if column else "string"
    if all(map(is_integer, present)):
        if any(read_as(value, "bigint") is None for value in present):
            return "string"
        if len(present) == len(column):
            return "bigint"
    if all(map(is_number, present)):
        return "double"
    return "boolean" if all(value in BOOLEANS for value in present) else "string"


class ParsedFile:
    def __init__(
        self, file_id, table_name, extract_date, arrived_at, file_bytes, sep=None
    ):
        self.id = file_id
        self.table = table_name
        self.day = extract_date
        self.arrived_at = arrived_at
        self.data = file_bytes
        self.text = file_bytes.decode("cp1251", "replace")
        self.sep = sep or detect_delimiter(self.text)
        everything = read_records(self.text, self.sep)
        self.records = [record for record in everything if not record.blank]
        self.n_blank = len(everything) - len(self.records)
        self.header = self.records[0].cells if self.records else []
        self.names = normalize_column_names(self.header)
        self.rows = self.records[1:]
        faults = set(map(self.fault_of, self.records)) if self.records else {"empty"}
        self.fault = next((fault for fault in ERROR_TYPES if fault in faults), None)

    def with_sep(self, sep):
        return ParsedFile(
            self.id, self.table, self.day, self.arrived_at, self.data, sep
        )

    def is_rectangle(self):
        whole = (
            len(r.cells) == len(self.header) and not r.bad_quote for r in self.records
        )
        return len(self.header) > 1 and self.rows and all(whole)

    def best_reading(self):
        fitting = filter(ParsedFile.is_rectangle, map(self.with_sep, SEP_NAMES))
        return max(fitting, key=lambda reading: len(reading.header), default=self)

    def fault_of(self, record):
        if "\ufffd" in record.text:
            return "bad_byte"
        if record.bad_quote:
            return "bad_quote"
        return "long_record" if len(record.cells) > len(self.header) else None

    def padded(self, record):
        return record.cells + [None] * (len(self.header) - len(record.cells))


class Delivery:
    def __init__(self, files):
        self.files = sorted(files, key=lambda file: file.id)
        first = self.files[0]
        self.table = first.table
        self.day = first.day
        self.names = first.names
        self.key = (self.table, self.day)
        faults = {file.fault for file in files}
        if len({(file.sep, tuple(file.header)) for file in files}) > 1:
            faults.add("mismatch")
        self.fault = next((fault for fault in ERROR_TYPES if fault in faults), None)
        self.origins = [
            (f.id, no) for f in self.files for no in range(1, len(f.rows) + 1)
        ]
        self.rows = [
            tuple(map(text_value, f.padded(r))) for f in self.files for r in f.rows
        ]

    @cached_property
    def columns(self):
        return [
            [row[position] for row in self.rows] for position in range(len(self.names))
        ]

    @cached_property
    def values(self):
        return [
            [value for value in column if value is not None] for column in self.columns
        ]

    @cached_property
    def types(self):
        return [infer_type(column) for column in self.columns]

    @cached_property
    def typed_rows(self):
        return [tuple(map(read_as, row, self.types)) for row in self.rows]

    def select(self, names):
        return [
            tuple(map(dict(zip(self.names, row)).get, names)) for row in self.typed_rows
        ]


class LandingZone:
    def __init__(self, rows):
        self.files = [ParsedFile(**row) for row in rows]
        groups = group_by(self.files, lambda file: (file.table, file.day))
        self.deliveries = [Delivery(groups[key]) for key in sorted(groups)]
        self.by_table = group_by(self.deliveries, lambda delivery: delivery.table)
        self.current = {table: history[-1] for table, history in self.by_table.items()}
        self.sound = [delivery for delivery in self.deliveries if not delivery.fault]
        self.current_sound = [
            delivery for delivery in self.current.values() if not delivery.fault
        ]
        self.steps = [
            (a, b) for a, b in zip(self.sound, self.sound[1:]) if a.table == b.table
        ]


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups
