"""Tests for the command-line interface."""

from datetime import date

import pytest

from dayshare.cli import build_parser, main
from dayshare.operators.postprocess import Corrections
from dayshare.queries.catalog import QUERIES


def parse(command_line: str):
    return build_parser().parse_args(command_line.split())


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())


def test_unknown_setting_is_reported(capsys):
    with pytest.raises(SystemExit):
        parse('final_forecast_export in --settings {"leaves":50}')
    assert "leaves" in capsys.readouterr().err


def test_result_is_printed_or_saved(spark, awkward_dir, tmp_path, capsys):
    command = [
        "series_first_rows",
        awkward_dir,
        "--country",
        "ab",
        "--brand",
        "c",
        "--n",
        "3",
    ]
    main(command)
    assert "2020-01-01" in capsys.readouterr().out
    main([*command, "--save", f"{tmp_path}/rows"])
    assert sorted(
        row.position for row in spark.read.parquet(f"{tmp_path}/rows").collect()
    ) == [1, 2, 3]
