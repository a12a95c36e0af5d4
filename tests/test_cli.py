"""Tests that the CLI exposes every job and its parameters."""

from datetime import date

import pandas as pd

from matchform.cli import build_parser, get_jobs, main
from matchform.sources.store import Store


def test_options_match_job_signature():
    arguments = (
        "collect_season --data-dir in --output out --start 2025-11-01 --strict".split()
    )
    options = build_parser().parse_args(arguments)
    assert (options.output, options.start, options.strict) == (
        "out",
        date(2025, 11, 1),
        True,
    )
    assert (options.season, options.end) == ("20252026", date(2026, 4, 30))


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in get_jobs())


def test_result_is_printed_and_saved(spark, awkward, tmp_path, capsys):
    main(
        [
            "preview_log",
            "--data-dir",
            awkward,
            "--rows",
            "3",
            "--save-to",
            str(tmp_path),
        ]
    )
    assert "log_position" in capsys.readouterr().out
    assert Store(spark, tmp_path).read("preview_log").count() == 3

    export_dir = tmp_path / "exports"
    main(
        f"stored_table --folder {tmp_path} --table preview_log --save-to {export_dir} --csv".split()
    )
    (csv_path,) = Store(spark, export_dir).files("stored_table")
    assert len(pd.read_csv(csv_path)) == 3
