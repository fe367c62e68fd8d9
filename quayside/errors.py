"""Exceptions raised when a load is rejected."""

from __future__ import annotations


class LoadError(Exception):
    """A load failed and left the target table unchanged."""


class MissingExtract(LoadError):
    """The landing folder has no file for the table."""

    def __init__(self, table: str, path: str):
        super().__init__(f"{table}: no extract at {path}")
        self.table = table


class FaultyExtract(LoadError):
    """The extract violates the parsing rules; ``fault`` identifies the error."""

    def __init__(self, table: str, fault: str, file: str | None = None):
        super().__init__(f"{table}: {fault}" + (f" in {file}" if file else ""))
        self.table = table
        self.fault = fault


class RowCountMismatch(LoadError):
    """The written and validated row counts differ, so the write was not published."""

    def __init__(self, target: str, expected: int, written: int):
        super().__init__(
            f"{target}: wrote {written} rows where {expected} were expected"
        )
