"""Quayside: load delimited extracts into typed staging tables with safe overwrites."""

from quayside.errors import FaultyExtract, LoadError, MissingExtract, RowCountMismatch
from quayside.session import build_session
from quayside.sinks.catalog import CatalogStage

__all__ = [
    "CatalogStage",
    "FaultyExtract",
    "LoadError",
    "MissingExtract",
    "RowCountMismatch",
    "build_session",
]
