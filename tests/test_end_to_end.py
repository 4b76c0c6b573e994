"""Tests for multi-stage pipelines: input validation, crash recovery and crawl scope filtering."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cratemill.operators.normalize import MalformedIdError
from cratemill.plans import catalog, end_to_end, end_to_end_sql
from cratemill.schemas import CATALOG_SCHEMAS
from cratemill.sources.tables import InputError
from tests.awkward import key_of
from tests.support import (
    Stopped,
    assert_matches_sql,
    read_csv_folder,
    read_rows,
    response,
    make_source_id,
    crash_before_commit_marker,
    collect_tuples,
    write_tables,
)

EMPTY_NON_ARTIST_TABLES = {"raw_albums": [], "raw_songs": [], "raw_features": []}


def list_part_files(directory):
    return sorted(Path(directory).rglob("part-*"))


def test_reports_all_input_errors_before_running(spark, data_dir, out_dir):
    write_tables(data_dir, raw_albums=[], raw_songs=[])
    pq.write_table(pa.table({"seq": ["1"]}), Path(data_dir, "raw_artists.parquet"))
    with pytest.raises(InputError) as exc_info:
        end_to_end.raw_to_genre_profile(spark, data_dir, out_dir)

    assert "raw_artists.seq should be bigint but is string" in str(exc_info.value)
    assert "raw_artists.genres should be array<string> but is missing" in str(
        exc_info.value
    )
    assert "raw_features.parquet is missing" in str(exc_info.value)
    assert not Path(out_dir).exists()


def test_restart_resumes_from_uncommitted_stage(spark, awkward_dir, out_dir):
    with crash_before_commit_marker("catalog/songs.csv"), pytest.raises(Stopped):
        end_to_end.write_catalog(spark, awkward_dir, out_dir)
    committed_files = list_part_files(f"{out_dir}/clean")
    uncommitted_files = list_part_files(f"{out_dir}/catalog/songs.csv")
    counts = end_to_end.write_catalog(spark, awkward_dir, out_dir)

    assert list_part_files(f"{out_dir}/clean") == committed_files
    assert list_part_files(f"{out_dir}/catalog/songs.csv") != uncommitted_files
    assert_matches_sql(counts, end_to_end_sql.CATALOG_ROW_COUNTS, awkward_dir)
    csv_row_counts = {
        name: len(read_csv_folder(f"{out_dir}/catalog/{name}.csv"))
        for name in CATALOG_SCHEMAS
    }
    assert csv_row_counts == dict(collect_tuples(counts))


def test_changed_inputs_or_options_trigger_recomputation(spark, data_dir, out_dir):
    def run_and_count_artists(**options):
        counts = end_to_end.write_catalog(spark, data_dir, out_dir, **options)
        return dict(collect_tuples(counts))["artists"]

    rows = [{"id": make_source_id("R", n), "followers": 1000 * n} for n in (1, 2, 3)]
    write_tables(data_dir, raw_artists=rows[:2], **EMPTY_NON_ARTIST_TABLES)
    assert run_and_count_artists() == 2
    write_tables(data_dir, raw_artists=rows)
    assert run_and_count_artists() == 3
    assert run_and_count_artists(min_followers=3000) == 1


@pytest.mark.parametrize("job", [catalog.undirected_edges, end_to_end.write_catalog])
def test_strict_mode_fails_before_writing_catalog(spark, data_dir, out_dir, job):
    artist = {
        "id": make_source_id("R", 1),
        "followers": 1000,
        "related_artists": ["short"],
    }
    write_tables(data_dir, raw_artists=[artist], **EMPTY_NON_ARTIST_TABLES)
    with pytest.raises(MalformedIdError, match="related_artists .* 'short'"):
        job(spark, data_dir, out_dir, strict=True)
    assert not list(Path(out_dir).rglob("db_*"))


def test_malformed_and_colliding_ids_are_quarantined(spark, data_dir, out_dir):
    first_id = make_source_id("R", 1)
    colliding_id = first_id[:-1] + "B"
    artists = [
        {"id": artist_id, "name": artist_id, "followers": 1000}
        for artist_id in (first_id, colliding_id, "short")
    ]
    write_tables(data_dir, raw_artists=artists, **EMPTY_NON_ARTIST_TABLES)
    end_to_end.raw_to_genre_profile(spark, data_dir, out_dir)

    assert [row["name"] for row in read_rows(out_dir, "catalog/db_artists")] == [
        first_id
    ]
    assert [row["value"] for row in read_rows(out_dir, "quarantine/malformed_ids")] == [
        "short"
    ]
    (collision,) = read_rows(out_dir, "quarantine/artists_colliding_ids")
    assert (collision["id"], collision["kept_id"]) == (colliding_id, first_id)


def test_replay_keeps_only_records_reachable_by_the_crawl(spark, data_dir, out_dir):
    seed_artist, unpopular_artist, two_hop_artist, unreachable_artist = (
        make_source_id("R", n) for n in range(4)
    )
    (
        debut,
        reissue,
        second_album,
        album_after_page_gap,
        compilation,
        unpopular_album,
        unreachable_album,
    ) = (make_source_id("L", n) for n in range(7))
    (
        first_page_song,
        second_page_song,
        orphan_page_song,
        reissue_song,
        song_without_features,
    ) = (make_source_id("S", n) for n in range(5))

    def make_artist(artist_id, followers=1000):
        return {"id": artist_id, "followers": {"total": followers}, "genres": ["rock"]}

    def make_album(album_id, name, album_type="album"):
        return {
            "id": album_id,
            "name": name,
            "album_type": album_type,
            "available_markets": ["US"],
        }

    def make_page(*items, has_next=False):
        return {"items": list(items), "next": "more" if has_next else None}

    def make_track(track_id):
        return {"id": track_id, "artists": [{"id": seed_artist}], "duration_ms": 100}

    first_page_albums = [
        make_album(debut, "One"),
        make_album(reissue, "ONE"),
        make_album(compilation, "Hits", "compilation"),
    ]
    album_details = [
        {"id": debut, "tracks": make_page(make_track(first_page_song), has_next=True)},
        {"id": reissue, "tracks": make_page(make_track(reissue_song))},
        {"id": second_album, "tracks": make_page(make_track(song_without_features))},
    ]
    audio_features = [
        {"id": song_id}
        for song_id in (
            first_page_song,
            second_page_song,
            orphan_page_song,
            reissue_song,
        )
    ]
    responses = [
        response("artist", seed_artist, make_artist(seed_artist)),
        response(
            "related_artists",
            seed_artist,
            {"artists": [make_artist(unpopular_artist, 5)]},
        ),
        response(
            "related_artists",
            unpopular_artist,
            {"artists": [make_artist(two_hop_artist)]},
        ),
        response("related_artists", two_hop_artist, {"artists": []}),
        response(
            "related_artists",
            unreachable_artist,
            {"artists": [make_artist(unreachable_artist), make_artist(seed_artist)]},
        ),
        response(
            "artist_albums",
            seed_artist,
            make_page(*first_page_albums, has_next=True),
            0,
        ),
        response(
            "artist_albums",
            seed_artist,
            make_page(make_album(second_album, "Two"), has_next=True),
            50,
        ),
        response(
            "artist_albums",
            seed_artist,
            make_page(make_album(album_after_page_gap, "Three")),
            150,
        ),
        response(
            "artist_albums",
            unpopular_artist,
            make_page(make_album(unpopular_album, "Four")),
            0,
        ),
        response(
            "artist_albums",
            unreachable_artist,
            make_page(make_album(unreachable_album, "Five")),
            0,
        ),
        response(
            "albums", f"{debut},{reissue},{second_album}", {"albums": album_details}
        ),
        response("album_tracks", debut, make_page(make_track(second_page_song)), 50),
        response(
            "album_tracks", second_album, make_page(make_track(orphan_page_song)), 50
        ),
        response("audio_features", "batch", {"audio_features": audio_features}),
    ]
    write_tables(data_dir, responses=responses)
    counts = dict(
        collect_tuples(end_to_end.replay_whole_crawl(spark, data_dir, out_dir))
    )

    expected_ids = {
        "artists": [seed_artist, two_hop_artist],
        "albums": [debut, second_album],
        "songs": [first_page_song, second_page_song],
    }
    for name, ids in expected_ids.items():
        rows = read_rows(out_dir, f"catalog/db_{name}")
        assert {row["id"] for row in rows} == {*map(key_of, ids)}
    assert len(counts) == 12
    assert counts["albums_aggregated"] == counts["genres_aggregated"] == 1
    assert counts["songs_genres"] == 2
