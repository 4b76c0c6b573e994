"""Tests for atomic batch writes to stored tables and idempotent, recoverable crawl merges."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from cratemill.operators.normalize import MalformedIdError
from cratemill.operators.profiles import album_profile
from cratemill.plans import analysis, analysis_sql, maintenance, maintenance_sql
from cratemill.schemas import CATALOG_SCHEMAS, INT, STRING, build_struct
from cratemill.sources import files
from cratemill.sources.literals import create_small_dataframe
from cratemill.sources.scratch import (
    release_materialized,
    materialize,
    get_shared_folder,
)
from cratemill.sources.stored import KeyedTable
from cratemill.sources.tables import read_table, table_path, write_table
from cratemill.sources.workspace import map_concurrently
from tests.awkward import genre_key, key_of
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    settings,
    make_source_id,
    crash_before_commit_marker,
    collect_tuples,
    write_tables,
)

PAIR_SCHEMA = build_struct(id=STRING, value=INT)


def test_compaction_preserves_upserts_and_deletes(spark, out_dir):
    table = KeyedTable(spark, out_dir, PAIR_SCHEMA, ["id"], max_changes=2)
    expected = {}
    steps = [("abc", ""), ("b", "a"), ("a", "c"), ("d", "b"), ("", "dz"), ("cd", "")]
    for step, (upserts, deletes) in enumerate(steps):
        previous_df = table.read()
        previous_expected = dict(expected)
        table.merge(
            create_small_dataframe(
                spark, "id string, value int", [(key, step) for key in upserts]
            ),
            create_small_dataframe(spark, "id string", zip(deletes)),
        )
        expected = {k: v for k, v in expected.items() if k not in deletes}
        expected |= dict.fromkeys(upserts, step)
        assert_same_rows(table.read(), expected.items())
        assert_same_rows(previous_df, previous_expected.items())
    assert list(table.commits().values()) == ["snapshot", "changes", "changes"] * 2
    assert table.superseded() == [
        f"{out_dir}/batch=0000000{batch}" for batch in range(3)
    ]


def test_batch_is_applied_exactly_once(spark, out_dir):
    table = KeyedTable(spark, out_dir, PAIR_SCHEMA, ["id"])
    for batch, value in [(0, 1), (0, 2), (1, 3), (1, 4)]:
        table.merge(
            create_small_dataframe(
                spark, "id string, value int", [(str(batch), value)]
            ),
            batch=batch,
        )
    assert_same_rows(table.read(), [("0", 1), ("1", 3)])


@pytest.mark.parametrize("name", ["artists", "songs"])
def test_upsert_is_atomic_and_idempotent(spark, awkward_dir, out_dir, name):
    upsert = getattr(maintenance, f"upsert_{name}")
    table = f"db_{name}"
    with crash_before_commit_marker("1.changes"), pytest.raises(Stopped):
        upsert(spark, awkward_dir, out_dir)
    assert_same_rows(
        read_table(spark, out_dir, table), read_table(spark, awkward_dir, table)
    )

    merged_df = upsert(spark, awkward_dir, out_dir)
    assert {outcome for *_, outcome in collect_tuples(merged_df)} == {
        "inserted",
        "updated",
        "unchanged",
    }
    rerun_df = upsert(spark, awkward_dir, out_dir)
    assert {outcome for *_, outcome in collect_tuples(rerun_df)} == {"unchanged"}
    assert_same_rows(read_table(spark, out_dir, table), merged_df.drop("outcome"))


def test_genre_links_are_replaced_only_for_recrawled_artists(spark, data_dir, out_dir):
    recrawled_id = make_source_id("R", 1)
    other_id = make_source_id("R", 2)

    def make_links(*pairs):
        return [(key_of(artist), genre_key(genre)) for artist, genre in pairs]

    existing_links = make_links(
        (recrawled_id, "pop"),
        (recrawled_id, "pop"),
        (recrawled_id, "rock"),
        (other_id, "pop"),
    )
    write_tables(
        data_dir,
        raw_artists=[
            {"id": recrawled_id, "followers": 1000, "genres": ["rock", "folk", "folk"]}
        ],
        db_genres=[{"id": genre_key("pop"), "name": "pop"}],
        db_artists_genres=[
            {"artist": artist, "genre": genre} for artist, genre in existing_links
        ],
    )
    report_df = maintenance.sync_artist_genres(spark, data_dir, out_dir)

    assert_same_rows(
        report_df.select("name", "outcome"), [("folk", "added"), ("pop", "removed")]
    )
    assert maintenance.sync_artist_genres(spark, data_dir, out_dir).count() == 0
    assert_same_rows(
        read_table(spark, out_dir, "db_artists_genres"),
        make_links((recrawled_id, "rock"), (recrawled_id, "folk"), (other_id, "pop")),
    )
    assert_same_rows(
        read_table(spark, out_dir, "db_genres").select("name"),
        zip(["pop", "rock", "folk"]),
    )


def test_stale_link_is_deleted_in_both_directions_only_between_recrawled_artists(
    spark, data_dir, out_dir
):
    a, b, c, d = (make_source_id("R", n) for n in range(4))
    existing_links = [
        (key_of(src), key_of(dst)) for src, dst in [(a, b), (b, a), (a, b), (c, a)]
    ]
    write_tables(
        data_dir,
        raw_artists=[
            {"id": a, "followers": 1000},
            {"id": b, "followers": 1000, "related_artists": [d]},
        ],
        db_artists_artists=[
            {"source": src, "target": dst} for src, dst in existing_links
        ],
    )
    assert_same_rows(
        maintenance.sync_related_artists(spark, data_dir, out_dir),
        [(key_of(a), key_of(b), "removed"), (key_of(b), key_of(d), "added")],
    )
    assert maintenance.sync_related_artists(spark, data_dir, out_dir).count() == 0
    assert_same_rows(
        read_table(spark, out_dir, "db_artists_artists"),
        [existing_links[-1], (key_of(b), key_of(d))],
    )


def test_catalog_merge_is_atomic_and_matches_per_table_merges(
    spark, awkward_dir, out_dir
):
    def collect_catalog(folder):
        return map_concurrently(
            spark,
            CATALOG_SCHEMAS,
            lambda n: collect_tuples(read_table(spark, folder, f"db_{n}")),
        )

    with pytest.raises(MalformedIdError):
        maintenance.merge_catalog(spark, awkward_dir, out_dir, strict=True)
    with crash_before_commit_marker("db_songs/_commits/1."), pytest.raises(Stopped):
        maintenance.merge_catalog(spark, awkward_dir, out_dir)
    for rows_after_crash, original_rows in zip(
        collect_catalog(out_dir).values(), collect_catalog(awkward_dir).values()
    ):
        assert_same_rows(rows_after_crash, original_rows)

    report_df = maintenance.merge_catalog(spark, awkward_dir, out_dir)
    assert_matches_sql(report_df, maintenance_sql.MERGE_COUNTS, awkward_dir)
    assert read_rows(out_dir, "quarantine/malformed_ids")
    rerun_df = maintenance.merge_catalog(spark, awkward_dir, out_dir)
    assert set(collect_tuples(rerun_df.select("added", "updated", "removed"))) == {
        (0, 0, 0)
    }
    assert maintenance.sync_artist_albums(spark, awkward_dir, out_dir).count() == 0


def test_analysis_jobs_can_read_maintained_catalog(
    spark, awkward_dir, data_dir, out_dir
):
    for name in ("artists", "albums", "songs"):
        getattr(maintenance, f"upsert_{name}")(spark, awkward_dir, out_dir)
    maintenance.sync_artist_genres(spark, awkward_dir, out_dir)
    assert maintenance.sync_artist_songs(spark, awkward_dir, out_dir).count() > 0
    assert maintenance.sync_artist_songs(spark, awkward_dir, out_dir).count() == 0

    for folder in Path(out_dir).glob("db_*"):
        write_table(
            read_table(spark, out_dir, folder.name), table_path(data_dir, folder.name)
        )
    assert_matches_sql(
        analysis.song_details(spark, out_dir), analysis_sql.SONG_DETAILS, data_dir
    )


def test_incremental_profile_refresh_matches_full_rebuild_after_crash(
    spark, data_dir, out_dir
):
    moved_song, existing_song, unrelated_song = (
        make_source_id("S", n) for n in range(3)
    )
    source_album, target_album, unrelated_album = (
        make_source_id("L", n) for n in range(3)
    )
    songs = [
        (moved_song, source_album, 1),
        (existing_song, target_album, 2),
        (unrelated_song, unrelated_album, 3),
    ]
    write_tables(
        data_dir,
        db_songs=[
            {"id": key_of(s), "album": key_of(a), "duration_ms": ms}
            for s, a, ms in songs
        ],
        raw_songs=[{"id": moved_song, "album": target_album, "duration_ms": 10}],
        raw_features=[{"id": moved_song}],
    )
    with crash_before_commit_marker("profiled_songs/_commits/1"), pytest.raises(
        Stopped
    ):
        maintenance.refresh_album_profiles(spark, data_dir, out_dir)
    refreshed_df = maintenance.refresh_album_profiles(spark, data_dir, out_dir)

    assert_same_rows(
        refreshed_df.select("album", "avg").dropna(), [(key_of(target_album), 6.0)]
    )
    profile_table = KeyedTable(
        spark, f"{out_dir}/album_profiles", maintenance.ALBUM_PROFILE_SCHEMA, ["album"]
    )
    assert_same_rows(
        profile_table.read(), album_profile(maintenance.upsert_songs(spark, data_dir))
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert materialize(spark.range(3)).count() == 3
    assert list(Path(tmp_path).rglob("*.parquet"))


def test_release_materialized_deletes_only_scratch_tables(spark, data_dir):
    source_df = read_table(
        spark, write_tables(data_dir, raw_songs=[{"id": "s"}]), "raw_songs"
    )
    retained_df = materialize(source_df)
    released_df = materialize(source_df)
    (released_file,) = released_df.inputFiles()
    for df in (source_df, retained_df.select("id"), released_df):
        release_materialized(df)

    assert (source_df.count(), retained_df.count()) == (1, 1)
    assert not files.exists(spark, released_file)


def test_cluster_does_not_fall_back_to_local_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
