"""Test CLI option parsing and result output."""

from datetime import date

import pytest

from keelbook import cli
from tests.support import rows_of


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.find_jobs())


def test_options_are_parsed_to_parameter_types():
    arguments = [
        "recommend_destinations",
        "in",
        "--cutoff",
        "2024-02-03",
        "--n-suggestions",
        "2",
    ]
    parsed = cli.build_parser().parse_args(arguments)
    assert (parsed.cutoff, parsed.n_suggestions) == (date(2024, 2, 3), 2)


def test_result_is_printed_or_written_to_parquet(spark, club_dir, tmp_path, capsys):
    cli.main(
        [
            "crew_candidates",
            club_dir,
            "--reservation",
            "2025-06-01||2025-06-05||Portugal||b1",
        ]
    )
    assert "Vega" in capsys.readouterr().out

    output_dir = str(tmp_path / "answer")
    options = ["--country", "Spain", "--output", output_dir]
    cli.main(["skippers_covering_all_locations", club_dir, *options])
    assert sorted(rows_of(spark.read.parquet(output_dir))) == [("s2",), ("s6",)]
