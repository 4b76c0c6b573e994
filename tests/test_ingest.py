"""Test response body parsing and idempotent ingestion. Malformed bodies are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cratemill.plans import imports, ingest
from cratemill.schemas import RESPONSE_BODY_SCHEMAS, RECORD_SCHEMAS
from cratemill.sources.responses import check_bodies, parse_bodies
from tests.support import (
    Stopped,
    make_arrow_table,
    assert_same_rows,
    read_csv_folder,
    response,
    crash_before_commit_marker,
    collect_tuples,
    write_tables,
)

PAGE_JSON = json.dumps(
    {"items": [{"id": "a", "artists": [{"id": "r"}], "name": '}"'}], "next": None}
)


def make_tracks_response(album_id, *track_ids):
    return response(
        "album_tracks",
        album_id,
        {"items": [{"id": track_id, "explicit": True} for track_id in track_ids]},
    )


def make_related_artists_response(artist_id, *related_ids):
    related_artists = [
        {"id": related_id, "name": f"{related_id} as seen by {artist_id}"}
        for related_id in related_ids
    ]
    return response("related_artists", artist_id, {"artists": related_artists})


@pytest.mark.parametrize(
    "read", [check_bodies, lambda df: parse_bodies(df, RESPONSE_BODY_SCHEMAS)]
)
def test_body_is_usable_only_if_it_is_a_single_complete_json_object(spark, read):
    valid_bodies = [
        PAGE_JSON,
        f" \n{PAGE_JSON}\n",
        "{}",
        '{"damage": 1, "complete": 2, "body": 3}',
    ]
    truncated_bodies = [PAGE_JSON[:length] for length in range(len(PAGE_JSON))]
    invalid_bodies = [
        None,
        "null",
        "[]",
        f"[{PAGE_JSON}]",
        '"{}"',
        "1",
        "<html>",
        "{'next': 'x'}",
        '{"a": NaN}',
    ]
    suffixes = (
        "}",
        "]",
        ",",
        " x",
        PAGE_JSON,
        f",{PAGE_JSON}",
        ',"next":null',
        '],"x":[1',
        ',{}],"x":[1',
        "]}",
    )
    trailing_data_bodies = [PAGE_JSON + suffix for suffix in suffixes]
    bodies = valid_bodies + truncated_bodies + invalid_bodies + trailing_data_bodies
    rows = [{**make_tracks_response("album"), "body": body} for body in bodies]

    checked_df = read(spark.createDataFrame(make_arrow_table("responses", rows)))
    usable_seqs = sorted(collect_tuples(checked_df.filter("usable").select("seq")))
    assert [bodies[seq - 1] for (seq,) in usable_seqs] == valid_bodies


def test_rerun_appends_only_new_responses_in_sequence_order(spark, data_dir, out_dir):
    first_batch = [
        make_tracks_response("x", "a", "b"),
        {**make_tracks_response("y"), "body": PAGE_JSON[:-1]},
    ]
    write_tables(data_dir, responses=first_batch)
    ingest.ingest_songs(spark, data_dir, out_dir)
    ingest.ingest_songs(spark, data_dir, out_dir)
    write_tables(
        data_dir,
        responses=[
            *first_batch,
            {**make_tracks_response("z", "d"), "seq": 9},
            make_tracks_response("x", "a"),
        ],
    )
    songs_df = ingest.ingest_songs(spark, data_dir, out_dir)

    assert_same_rows(
        songs_df.select("seq", "id"), [(1, "a"), (1, "b"), (4, "a"), (9, "d")]
    )
    records = read_csv_folder(Path(out_dir, "songs.csv"))
    assert [(record["id"], record["explicit"]) for record in records] == [
        (song_id, "1") for song_id in "abad"
    ]
    quarantined = pq.read_table(Path(out_dir, "quarantine/songs_responses"))
    assert quarantined["body"].to_pylist() == [PAGE_JSON[:-1]]


@pytest.mark.parametrize("output", ["journal", "songs.csv", "quarantine"])
def test_restart_recovers_from_crash_before_commit(spark, data_dir, out_dir, output):
    write_tables(data_dir, responses=[make_tracks_response("x", "a")])
    with crash_before_commit_marker(f"out/{output}"), pytest.raises(Stopped):
        ingest.ingest_songs(spark, data_dir, out_dir)
    write_tables(
        data_dir,
        responses=[make_tracks_response("x", "a"), make_tracks_response("y", "b")],
    )

    assert ingest.ingest_songs(spark, data_dir, out_dir).count() == 2
    assert [record["id"] for record in read_csv_folder(Path(out_dir, "songs.csv"))] == [
        "a",
        "b",
    ]


def test_artist_is_deferred_until_its_metadata_arrives(spark, data_dir, out_dir):
    write_tables(data_dir, responses=[make_related_artists_response("a", "b")])
    assert ingest.ingest_artists(spark, data_dir, out_dir).count() == 0
    write_tables(
        data_dir,
        responses=[
            make_related_artists_response("a", "b"),
            make_related_artists_response("b", "a", "b"),
        ],
    )

    assert_same_rows(
        ingest.ingest_artists(spark, data_dir, out_dir).select(
            "seq", "name", "related_artists"
        ),
        [(1, "a as seen by b", ["b"]), (2, "b as seen by a", ["a", "b"])],
    )


def test_incremental_artist_ingest_parses_only_new_bodies(spark, data_dir, out_dir):
    write_tables(data_dir, responses=[make_related_artists_response("a", "b")])
    ingest.ingest_artists(spark, data_dir, out_dir)
    write_tables(
        data_dir,
        responses=[
            {**make_related_artists_response("a"), "body": "gone"},
            make_related_artists_response("b", "a"),
        ],
    )

    assert_same_rows(
        ingest.ingest_artists(spark, data_dir, out_dir).select(
            "name", "related_artists"
        ),
        [("a as seen by b", ["b"]), ("b as seen by a", ["a"])],
    )


def test_importing_ingested_csv_matches_importing_responses(
    spark, awkward_dir, out_dir
):
    for kind in RECORD_SCHEMAS:
        getattr(ingest, f"ingest_{kind}")(spark, awkward_dir, out_dir)
    csv_import_df = imports.import_crawl_csv(spark, out_dir)
    assert_same_rows(csv_import_df, imports.import_responses(spark, awkward_dir))
