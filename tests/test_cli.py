"""Tests for the command-line interface."""

from datetime import date

import pytest

from carrel.cli import JOBS, build_parser, main
from tests.support import gate_record, rows


def test_every_job_prints_help(capsys):
    parser = build_parser()
    for job_name in JOBS:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([job_name, "--help"])
        assert exc_info.value.code == 0 and "--data" in capsys.readouterr().out
    assert "panoramic_portrait" in parser.format_help()


def test_applies_options_and_writes_report_under_job_name(spark, library, tmp_path):
    data_dir = library(
        patrons=[{"user_id": 7}], entry_records=[gate_record(1, 7, "2025-01-01 09:00")]
    )
    main(
        [
            "long_absence",
            "--data",
            data_dir,
            "--out",
            str(tmp_path),
            "--as-of",
            "2025-01-10",
            "--absent-days",
            "8",
        ]
    )
    assert rows(spark.read.parquet(str(tmp_path / "long_absence"))) == [
        (7, "absent", date(2025, 1, 1), 9, None)
    ]


def test_reads_required_key_from_file(spark, library, tmp_path):
    data_dir = library(entry_records=[gate_record(1, 7, "2025-06-01 03:00")])
    argv = ["campus_safety_alerts", "--data", data_dir, "--out", str(tmp_path)]
    with pytest.raises(SystemExit):
        main(argv)
    # Dummy key, for testing only.
    (tmp_path / "key").write_text("not-a-real-key\n")
    main([*argv, "--key-file", str(tmp_path / "key")])
    assert (
        spark.read.parquet(str(tmp_path / "safety_alerts")).first().reason
        == "night_entry"
    )
