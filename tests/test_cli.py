"""Tests for CLI job discovery and option forwarding."""

import pytest

from cratemill.cli import discover_jobs, main
from tests.statements import SQL_BY_JOB
from tests.support import read_rows, write_tables

ARTISTS = [
    {"id": "a", "followers": 10, "related_artists": []},
    {"id": "b", "followers": 5, "related_artists": ["c"]},
]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert set(SQL_BY_JOB) <= set(discover_jobs().values())
    assert set(discover_jobs()) <= set(help_tokens)


def test_forwards_options_to_job(spark, data_dir, out_dir):
    write_tables(data_dir, raw_artists=ARTISTS)
    main(["clean_artists", data_dir, out_dir, "--min-followers", "10"])
    assert [row["id"] for row in read_rows(out_dir, "artists_filtered")] == ["a"]


def test_saves_result_when_job_writes_no_output(spark, data_dir, out_dir):
    write_tables(data_dir, raw_artists=ARTISTS)
    main(
        [
            "reachable_artists",
            data_dir,
            out_dir,
            "--start",
            "b",
            "--max-steps",
            "5",
            "--show",
            "0",
        ]
    )
    assert {row["id"] for row in read_rows(out_dir, "reachable_artists")} == {"b", "c"}
