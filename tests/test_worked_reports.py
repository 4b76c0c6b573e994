"""Tests for audits and analyses against hand-computed results. Malformed rows are synthetic."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cratemill.plans import (
    analysis,
    audits,
    cleaning,
    crawl_planning,
    end_to_end,
    exchange,
    imports,
    network,
    sound,
)
from cratemill.schemas import CATALOG_SCHEMAS, RECORD_SCHEMAS
from cratemill.sources.tables import InputError
from cratemill.streaming import jobs as streams
from tests.awkward import key_of
from tests.statements import SQL_BY_JOB
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    read_csv_folder,
    read_rows,
    response,
    make_source_id,
    crash_before_commit_marker,
    table,
    collect_tuples,
    write_tables,
)

A, B, C = (make_source_id("R", n) for n in range(3))
L1, L2, L3, L4 = (make_source_id("L", n) for n in range(4))
S1, S2, S3 = (make_source_id("S", n) for n in range(3))
S1_COLLIDING_ID = S1[:-1] + "B"
SONG_HEADER, FEATURE_HEADER = (
    ",".join(RECORD_SCHEMAS[kind].names) for kind in ("songs", "features")
)
EXTENDED_BODY = '{"items":[{"id":"a"}]},"next":null'
MAY, JUNE = date(2001, 5, 1), date(2003, 6, 1)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    page = response("album_tracks", L1, {"items": []}, 0)
    return write_tables(
        tmp_path_factory.mktemp("reports"),
        responses=[page, page, {**page, "status": 429}]
        + [{**page, "request_id": L2, "body": EXTENDED_BODY}],
        crawl_files=table(
            "file_id kind content",
            (
                1,
                "songs",
                f"{SONG_HEADER}\n{S1},later,,,,,,\n{SONG_HEADER}\ntorn,\n,x,,,,,,\n",
            ),
            (2, "songs", f'{SONG_HEADER}\nnew,"a,b",,,7,1,,\nnew,again,,,,,,\n'),
            (3, "features", f"{FEATURE_HEADER}\nnew,0.5{',' * 11}\n"),
        ),
        raw_artists=table(
            "id followers related_artists",
            (A, 2000, [None, B, "unknown", B]),
            (B, 5, [A]),
            (C, 1000, [A]),
            (B, 5, [A]),
            (B, 5000, [A]),
        ),
        raw_albums=table(
            "id name artists type total_tracks markets",
            (L1, "Blue", [B, A], "album", 2, ["US"]),
            (L2, "BLUE", [B, A], "album", 2, ["US", "DE"]),
            (L3, "Red", [B], "single", 1, ["US"]),
            (L4, "Best", [A], "compilation", 9, []),
        ),
        raw_songs=table(
            "id name album",
            (S2, "two", L2),
            (S1, "one", L2),
            (S2, "two", L2),
            (S1_COLLIDING_ID, "twin", L2),
            ("short", "odd", L1),
        ),
        raw_features=table(
            "id energy", (S1, 0.0), (S3, 1.5), (S3, 1.5), ("short", None)
        ),
        db_artists=table(
            "id name followers", ("a", "A", 10), ("b", "B", 20), ("c", "C", 20)
        ),
        db_albums=table(
            "id type release_date", ("x", "album", MAY), ("y", "single", JUNE)
        ),
        db_songs=table(
            "id name album duration_ms mode energy",
            ("1", "Straße", "x", 100, 1, 0.1),
            ("2", "STRASSE", "y", 100, 1, 0.1),
            ("3", "Other", "x", 110, 1, None),
            ("4", "Other", "x", 120, 0, None),
            ("5", "Long", "lost", 181, None, 0.9),
            ("6", "Nobody's", "x", 100, 0, 0.1),
        ),
        db_genres=table("id name", ("r", "rock")),
        db_artists_songs=table(
            "artist song", *(("a", song) for song in "112345"), ("z", "3")
        ),
        db_artists_genres=table(
            "artist genre", ("a", "r"), ("c", "r"), ("b", "r"), ("a", "q")
        ),
        db_artists_albums=table(
            "artist album", *map(tuple, ["ax", "ax", "bx", "by", "bw"])
        ),
        db_artists_artists=table(
            "source target", *map(tuple, ["ba", "ab", "bc", "ca", "zz"])
        ),
    )


# Each case is (job, row filter, columns to compare, expected rows).
EXPECTED_REPORTS = [
    (
        audits.response_audit,
        "true",
        "status outcome responses requests",
        [(200, "usable", 2, 1), (200, "unreadable", 1, 1), (429, "failed", 1, 1)],
    ),
    (crawl_planning.failed_requests, "true", "request_id", [(L2,)]),
    (
        audits.csv_file_audit,
        "kind = 'songs'",
        "file_id headers wrong_width empty_id data_records",
        [(1, 2, 1, 1, 1), (2, 1, 0, 0, 2)],
    ),
    (
        audits.id_key_audit,
        "true",
        "id problem uuid",
        [
            ("short", "malformed", None),
            *((s, "collision", key_of(S1)) for s in (S1, S1_COLLIDING_ID)),
        ],
    ),
    (audits.conflicting_repeats, "true", "*", [("artists", B, 3, 2, 2, 5)]),
    (
        audits.cleaning_funnel,
        "dropped > 0",
        "*",
        [
            ("artists", "deduplicated", 3, 2),
            ("artists", "popular", 2, 1),
            ("albums", "available", 3, 1),
            ("albums", "one_edition", 2, 1),
            ("songs", "deduplicated", 4, 1),
            ("songs", "with_features", 2, 2),
        ],
    ),
    (
        audits.merge_leftovers,
        "true",
        "*",
        [
            (S2, "features", 2, L2),
            (S1_COLLIDING_ID, "features", 1, L2),
            (S3, "song", 2, None),
        ],
    ),
    (
        audits.feature_range_audit,
        "present > 0",
        "*",
        [("energy", 2, 1, 1, 0, 1, 0.0, 1.5)],
    ),
    (
        audits.incomplete_albums,
        "true",
        "*",
        [(L2, 2, 3, "too_many"), (L3, 1, 0, "no_songs")],
    ),
    (
        audits.catalog_integrity,
        "dangling_rows > 0",
        "*",
        [
            ("db_songs.album", 6, 1, 1, 0),
            ("db_artists_songs.artist", 7, 1, 1, 2),
            ("db_artists_genres.genre", 4, 1, 1, 0),
        ],
    ),
    (
        audits.dangling_links,
        "true",
        "*",
        [
            ("db_artists_albums.album", "w", 1),
            ("db_artists_artists.source", "z", 1),
            ("db_artists_artists.target", "z", 1),
        ],
    ),
    (
        cleaning.album_editions,
        "true",
        "*",
        [(L1, L2, 1, 2), (L2, L2, 2, 2), (L3, L3, 1, 1)],
    ),
    (
        cleaning.album_song_pages,
        "true",
        "*",
        [(L2, 0, [S2, S1, S1_COLLIDING_ID]), (L1, 0, ["short"])],
    ),
    (cleaning.albums_in_scope, "true", "id artists", [(L1, [B, A]), (L2, [B, A])]),
    (
        cleaning.songs_in_scope,
        "true",
        "id has_features",
        [(S1, True), (S2, False), (S1_COLLIDING_ID, False)],
    ),
    (
        exchange.combine_runs,
        "copies > 1",
        "id name file_id",
        [(S1, "one", None), (S2, "two", None), ("new", "a,b", 2)],
    ),
    (crawl_planning.album_list_requests, "true", "*", [("artist_albums", C, 0)]),
    (
        crawl_planning.ingest_progress,
        "true",
        "*",
        [
            ("artists", 5, 3, 1),
            ("albums", 4, 2, 1),
            ("songs", 5, 2, 1),
            ("features", 4, 4, 2),
        ],
    ),
    (
        network.related_edges,
        "true",
        "*",
        [
            (A, B, 2, True, True),
            (A, "unknown", 3, False, False),
            (B, A, 1, True, True),
            (C, A, 1, False, True),
        ],
    ),
    (network.artist_pagerank, f"id = '{C}'", "score", [(0.05,)]),
    (analysis.repeated_recordings, "true", "*", [("1", "1", 2, 2), ("2", "1", 2, 2)]),
    (
        analysis.top_artists_per_genre,
        "true",
        "place artist songs",
        [(1, "b", 0), (2, "c", 0), (3, "a", 5)],
    ),
    (
        analysis.genre_category_shares,
        "true",
        "value songs share",
        [(1, 3, 0.75), (0, 1, 0.25)],
    ),
    (analysis.genre_measure_correlation, "measure = 'energy'", "n r", [(3, 1 / 3)]),
    (
        analysis.genre_outlier_songs,
        "true",
        "song value q1 q3",
        [("5", 181.0, 100.0, 120.0)],
    ),
    (sound.measure_correlations, "n > 0", "*", [("duration_ms", "energy", 4, 1.0)]),
    (
        analysis.artist_discography,
        "true",
        "*",
        [
            ("a", "A", 1, 1, 0, MAY, MAY, 3, 2),
            ("b", "B", 2, 1, 1, MAY, JUNE, 0, 0),
            ("c", "C", 0, 0, 0, None, None, 0, 0),
        ],
    ),
    (
        analysis.related_artist_affinity,
        "true",
        "*",
        [(*pair, 1, 1, None) for pair in ("ab", "ac", "bc")],
    ),
]


@pytest.mark.parametrize("answer", EXPECTED_REPORTS, ids=lambda case: case[0].__name__)
def test_report_matches_expected_rows(spark, tables, answer):
    job, row_filter, columns, expected = answer
    assert_same_rows(
        job(spark, tables).filter(row_filter).select(*columns.split()), expected
    )


def test_orphan_rows_are_written(spark, tables, out_dir):
    audits.catalog_integrity(spark, tables, out_dir)
    audits.dangling_links(spark, tables, out_dir)
    assert [row["id"] for row in read_rows(out_dir, "dangling/db_songs.album")] == ["5"]
    assert read_rows(out_dir, "dangling/db_artists_songs.artist") == [
        {"artist": "z", "song": "3"}
    ]
    assert read_rows(out_dir, "dangling/db_artists_albums.album") == [
        {"artist": "b", "album": "w"}
    ]
    assert len(list(Path(out_dir, "dangling").iterdir())) == 9


@pytest.mark.parametrize(
    "job",
    [
        audits.response_audit,
        end_to_end.responses_to_album_profile,
        streams.stream_ingest,
        streams.stream_responses_to_songs,
    ],
)
def test_unparseable_responses_are_quarantined_unmodified(spark, tables, out_dir, job):
    job(spark, tables, out_dir)
    (quarantine_path,) = Path(out_dir, "quarantine").glob("responses*")
    assert collect_tuples(pq.read_table(quarantine_path).select(["seq", "body"])) == [
        (4, EXTENDED_BODY)
    ]


def test_merged_csv_and_in_scope_tables_are_written(spark, tables, out_dir):
    exchange.merge_features_csv(spark, tables, out_dir)
    (record,) = read_csv_folder(Path(out_dir, "songs_merged.csv"))
    assert [cell for cell in record.values() if cell] == ["new", "a,b", "7", "1", "0.5"]

    cleaning.songs_in_scope(spark, tables, out_dir)
    expected_ids = {
        "artists": {A, C},
        "albums": {L2},
        "songs": {S1, S2, S1_COLLIDING_ID},
        "features": {S1},
    }
    assert {
        k: {row["id"] for row in read_rows(out_dir, f"{k}_in_scope")}
        for k in expected_ids
    } == expected_ids


def test_work_list_csvs_are_ordered_and_overwritten_on_rerun(spark, tables, out_dir):
    crawl_planning.export_work_lists(spark, tables, out_dir, min_followers=0)
    crawl_planning.export_work_lists(spark, tables, out_dir)
    albums, songs, features = (
        read_csv_folder(Path(out_dir, f"{kind}_work_list.csv"))
        for kind in ("albums", "songs", "features")
    )
    assert albums == [{"id": A}, {"id": C}]
    assert [(row["id"], row["markets"]) for row in songs] == [
        (L2, '["US","DE"]'),
        (L3, '["US"]'),
    ]
    assert [row["id"] for row in features] == [S2, S1, S1_COLLIDING_ID, "short"]
    assert (list(songs[0]), list(features[0])) == (
        RECORD_SCHEMAS["albums"].names,
        RECORD_SCHEMAS["songs"].names,
    )


def test_batch_limit_logs_number_of_skipped_batches(spark, tables, caplog):
    assert crawl_planning.album_batches(spark, tables, size=1).count() == 2
    assert (
        crawl_planning.capped_album_batches(spark, tables, size=1, batches=1).count()
        == 1
    )
    assert "1 of 2 album batches" in caplog.text


def test_catalog_load_returns_control_totals_and_quarantines_bad_records(
    spark, data_dir, out_dir
):
    Path(data_dir).mkdir()
    for name, schema in CATALOG_SCHEMAS.items():
        records = 'a," é\r\n",5\nb,,5\nc,NA,many\n' if name == "artists" else ""
        Path(data_dir, f"{name}.csv").write_bytes(
            f"{','.join(schema.names)}\n{records}".encode()
        )
    with pytest.raises(InputError, match="bad_followers"):
        imports.load_catalog_csv(spark, data_dir, out_dir, strict=True)
    assert not list(Path(out_dir).glob("db_*"))

    totals = collect_tuples(imports.load_catalog_csv(spark, data_dir, out_dir))
    assert len(totals) == 37
    assert_same_rows(
        [row[1:] for row in totals if row[2]],
        [("id", 2, 0, 2, 2.0), ("name", 2, 1, 1, 4.0), ("followers", 2, 0, 1, 10.0)],
    )
    (quarantined_row,) = read_rows(out_dir, "quarantine/artists_records")
    assert quarantined_row["record"] == "c,NA,many"


@pytest.mark.parametrize(
    "job", [end_to_end.raw_to_genre_profile, end_to_end.responses_to_album_profile]
)
def test_resume_after_crash_skips_completed_stages(spark, tiny_dir, out_dir, job):
    with crash_before_commit_marker("albums_aggregated"), pytest.raises(Stopped):
        job(spark, tiny_dir, out_dir)
    marker_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(out_dir).rglob("_FINISHED_*")
    }
    assert_matches_sql(job(spark, tiny_dir, out_dir), SQL_BY_JOB[job], tiny_dir)
    assert marker_mtimes and all(
        path.stat().st_mtime_ns == mtime for path, mtime in marker_mtimes.items()
    )
