"""Tests for the command-line interface."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from chipledger.cli import build_parser, main
from chipledger.jobs import all_jobs


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in all_jobs())


def test_options_are_parsed_as_job_parameter_types():
    parse = build_parser().parse_args
    assert parse(["recent_chips", "data", "--as-of", "2020-02-29"]).as_of == date(
        2020, 2, 29
    )
    assert parse(["recent_chips", "data", "--as-of", "today"]).as_of >= date(
        2024, 8, 31
    )
    assert parse(["read_as_of", "data", "--at", "2024-08-20 09:00"]).at == datetime(
        2024, 8, 20, 9
    )
    assert parse(["find_pets_by_name", "data", "--names", "a", "b'"]).names == [
        "a",
        "b'",
    ]


def test_missing_table_exits_with_one_line_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="recent_chips: .*chips.parquet"):
        main(["recent_chips", str(tmp_path)])
