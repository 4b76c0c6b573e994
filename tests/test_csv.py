"""Test the CSV readers and writer against Python's ``csv`` module. Malformed files are synthetic."""

import csv
import io
import json
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from cratemill.plans import end_to_end, exchange, imports
from cratemill.schemas import CATALOG_SCHEMAS, RECORD_SCHEMAS, STRING, build_struct
from cratemill.sources import csv_files
from cratemill.sources.literals import create_small_dataframe
from tests.support import (
    assert_same_rows,
    read_csv_folder,
    read_rows,
    collect_tuples,
    write_tables,
)

edge_case_text_strategy = st.text(
    alphabet="ab,\"\n\r\\\t #'é🎸\u2028\ufeff\x00\x1a", max_size=6
)
records_strategy = st.lists(
    st.tuples(edge_case_text_strategy, edge_case_text_strategy),
    min_size=40,
    max_size=60,
)
few_examples_settings = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)

ARTISTS_CSV = '''id,name,followers,genres,related_artists
a," Two
lines, ""quoted"" ",1000.0,"['children\\'s']",[]

id,name,followers,genres,related_artists
b,NA,,,
c,torn,5
,no id,5,[],[]
d,uncounted,n/a,[],[]
e,open list,5,"[""rock""",[]
'''
VALID_ARTISTS = [
    ("a", ' Two\nlines, "quoted" ', 1000, ["children's"], []),
    ("b", "NA", None, None, None),
]
REJECTION_REASONS = ["wrong_width", "empty_id", "bad_followers", "bad_genres"]


@few_examples_settings
@given(rows=records_strategy, ending=st.sampled_from(["\n", "\r\n"]))
def test_split_records_matches_python_csv(spark, rows, ending):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=ending).writerows(rows)
    files_df = create_small_dataframe(
        spark, "file_id long, kind string, content string", [(1, "", buffer.getvalue())]
    )
    records_df = csv_files.split_records(files_df).orderBy("position").select("cells")
    assert [tuple(cells) for (cells,) in collect_tuples(records_df)] == rows


@few_examples_settings
@given(rows=records_strategy)
def test_written_csv_round_trips_through_every_reader(spark, tmp_path_factory, rows):
    csv_dir = str(tmp_path_factory.mktemp("written") / "table.csv")
    rows = [(f"#{index}", *row) for index, row in enumerate([*rows, ('\x00"', '\\"')])]
    csv_files.write_csv(
        create_small_dataframe(spark, "id string, a string, b string", rows), csv_dir
    )

    assert [tuple(record.values()) for record in read_csv_folder(csv_dir)] == rows
    rows_with_nulls = [tuple(cell or None for cell in row) for row in rows]
    assert (
        collect_tuples(csv_files.read_csv_text(spark, csv_dir, ["id", "a", "b"]))
        == rows_with_nulls
    )
    decoded_df = csv_files.read_csv_files(
        spark, csv_dir, build_struct(id=STRING, a=STRING, b=STRING)
    )
    assert (
        collect_tuples(csv_files.get_valid_records(decoded_df).select("id", "a", "b"))
        == rows_with_nulls
    )


def test_megabyte_sized_cell_does_not_overflow_stack(spark):
    name = 'ab"\n' * 300_000
    genres = ["it's"] * 100_000
    buffer = io.StringIO()
    csv.writer(buffer).writerow(
        ["a", name, 1, json.dumps(genres), json.dumps(genres, separators=",:")]
    )
    files_df = create_small_dataframe(
        spark,
        "file_id long, kind string, content string",
        [(1, "artists", buffer.getvalue())],
    )
    valid_df = csv_files.get_valid_records(csv_files.load_records(files_df, "artists"))
    assert collect_tuples(valid_df.select("name", "genres", "related_artists")) == [
        (name, genres, genres)
    ]


def test_invalid_records_are_quarantined_with_file_id_and_reason(
    spark, data_dir, out_dir
):
    write_tables(
        data_dir,
        crawl_files=[{"file_id": 7, "kind": "artists", "content": ARTISTS_CSV}],
    )
    artists_df = exchange.load_artists_csv(spark, data_dir, out_dir)

    assert_same_rows(artists_df, [(7, *artist) for artist in VALID_ARTISTS])
    quarantined = read_rows(out_dir, "quarantine/artists_records")
    assert [(row["file_id"], row["problem"]) for row in quarantined] == [
        (7, p) for p in REJECTION_REASONS
    ]
    assert quarantined[0]["record"] == "c,torn,5"


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_files_on_disk_parse_the_same_as_files_stored_in_a_table(
    spark, tmp_path, ending
):
    path = tmp_path / "artists.csv"
    with path.open("w", newline="") as file:
        csv.writer(file, lineterminator=ending).writerows(
            csv.reader(io.StringIO(ARTISTS_CSV))
        )
    decoded_df = csv_files.read_csv_files(spark, str(path), RECORD_SCHEMAS["artists"])

    assert_same_rows(
        csv_files.get_valid_records(decoded_df).select(
            *RECORD_SCHEMAS["artists"].names
        ),
        VALID_ARTISTS,
    )
    assert [
        row.problem for row in csv_files.get_invalid_records(decoded_df).collect()
    ] == REJECTION_REASONS


def test_missing_input_raises_path_not_found(spark, data_dir, out_dir):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        exchange.load_songs_csv(spark, data_dir, out_dir)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        imports.import_crawl_csv(spark, data_dir, out_dir)


def test_song_export_overwrites_or_appends(spark, data_dir, out_dir):
    song = {
        "id": "s",
        "name": "",
        "artists": ["é", None],
        "explicit": True,
        "duration_ms": 10**12,
    }
    write_tables(data_dir, raw_songs=[song])
    expected_row = ("s", None, None, '["é",null]', "1000000000000", "1", None, None)

    assert collect_tuples(exchange.export_songs_csv(spark, data_dir, out_dir)) == [
        expected_row
    ]
    assert (
        collect_tuples(exchange.export_songs_csv(spark, data_dir, out_dir, append=True))
        == [expected_row] * 2
    )
    assert collect_tuples(exchange.export_songs_csv(spark, data_dir, out_dir)) == [
        expected_row
    ]


@pytest.mark.parametrize("target", [".", "raw_songs.parquet", "..", "other/.."])
def test_rejects_output_path_overlapping_input(spark, data_dir, target):
    write_tables(data_dir, raw_songs=[{"id": "s"}])
    with pytest.raises(ValueError, match="overlaps the input"):
        exchange.export_songs_csv(spark, data_dir, f"file://{data_dir}/{target}")


def test_refuses_to_overwrite_files_not_written_by_a_job(spark, data_dir, out_dir):
    write_tables(data_dir, raw_songs=[{"id": "s"}])
    Path(out_dir).mkdir()
    Path(out_dir, "songs.csv").write_text("precious")
    with pytest.raises(ValueError, match="no job has written"):
        exchange.export_songs_csv(spark, data_dir, out_dir)


def test_writes_id_list_for_each_record_kind(spark, tiny_dir, out_dir):
    returned_ids = collect_tuples(
        exchange.csv_id_lists(spark, tiny_dir, out_dir).select("kind", "id")
    )
    written_ids = [
        (kind, record["id"])
        for kind in RECORD_SCHEMAS
        for record in read_csv_folder(Path(out_dir, f"{kind}_ids.csv"))
    ]
    assert sorted(written_ids) == sorted(returned_ids)


def test_catalog_round_trips_through_csv(spark, awkward_dir, tmp_path):
    end_to_end.write_catalog(spark, awkward_dir, str(tmp_path / "built"))
    imports.import_catalog_csv(
        spark, str(tmp_path / "built/catalog"), str(tmp_path / "loaded")
    )
    for name in CATALOG_SCHEMAS:
        original_rows, imported_rows = (
            read_rows(tmp_path / subdir, f"db_{name}")
            for subdir in ("built/catalog", "loaded")
        )
        expected_rows = [
            [None if v == "" else v for v in row.values()] for row in original_rows
        ]
        assert_same_rows([row.values() for row in imported_rows], expected_rows)
