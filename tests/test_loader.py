"""Tests for loading files from a landing folder, using synthetic valid and malformed extracts."""

import io
import math
import uuid

import pandas as pd
import pytest

from quayside import (
    CatalogStage,
)
from quayside.cli import main
from quayside.operators.column_reports import column_types
from quayside.operators.delivery_reports import build_validation_report
from tests.made_up import day, encode, make_landing_rows, write_tables
from tests.support import assert_rows_equal


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "входящие [1] 100%"
    folder.mkdir()
    return folder


@pytest.fixture
def stage(spark, tmp_path):
    return CatalogStage(
        spark, str(tmp_path / "it's a stage"), f"stage_{uuid.uuid4().hex}"
    )


def test_cli_load(stage, landing):
    command = [
        "load",
        str(landing),
        "--location",
        stage.location,
        "--schema",
        stage.schema,
    ]
    (landing / "deal_info.csv").write_text("a\n1\n")
    assert main(command) == 1
    (landing / "product_info.csv").write_text("b\nx\n")
    assert main(command) == 0
    assert_rows_equal(stage.read("product_info"), [("x",)])


def test_cli_run(spark, tmp_path):
    folder = write_tables(
        tmp_path, landing_files=make_landing_rows(("t", 1, "a|b\r\n"))
    )
    assert (
        main(["run", "detect_delimiters", folder, "--result", f"{tmp_path}/result"])
        == 0
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/result"), [(1, "pipe", "CRLF")])
