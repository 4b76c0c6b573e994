"""Tests for cleaning, normalization and profiling on a small crawl with hand-computed results."""

from datetime import date
from pathlib import Path
from statistics import mean, pstdev, stdev

import pytest

from cratemill.operators.statistics import get_statistic_columns
from cratemill.plans import (
    catalog,
    cleaning,
    crawl_planning,
    end_to_end,
    network,
    profiles,
)
from tests.awkward import genre_key, key_of
from tests.support import (
    assert_same_rows,
    read_csv_folder,
    read_rows,
    make_source_id,
    table,
    collect_tuples,
    write_tables,
)

R1, R2, R3, R4 = (make_source_id("R", n) for n in range(1, 5))
L1, L2, L3, L4, L5, L6 = (make_source_id("L", n) for n in range(1, 7))
S1, S2, S3, S4, S5, S6, S9 = (make_source_id("S", n) for n in (1, 2, 3, 4, 5, 6, 9))


@pytest.fixture(scope="module")
def crawl(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("crawl"),
        raw_artists=table(
            "id followers genres related_artists",
            (R1, 5000, ["rock", "pop"], [R2, R3]),
            (R2, 1000, ["rock"], [R1, R2]),
            (R3, 999, ["jazz"], [R1]),
            (R1, 5001, ["rock"], [R2]),
            (R4, 2000, [], [R1]),
        ),
        raw_albums=table(
            "id name artists release_date total_tracks markets",
            (L1, "Blue", [R1], "1999", 4, ["US"]),
            (L2, "BLUE", [R1], "1999-07", 4, ["US", "DE"]),
            (L3, "Green", [R1], "1999-07-04", 4, []),
            (L4, "Straße", [R1, R2], "0000", 2, ["DE"]),
            (L5, "STRASSE", [R1, R2], "2001", 2, ["US"]),
            (L6, "Straße", [R2, R1], "2001-02-30", 2, ["DE"]),
        ),
        raw_songs=table(
            "id album artists duration_ms",
            (S1, L2, [R1, R2], 100),
            (S2, L2, [R1], 200),
            (S3, L2, [R1], 400),
            (S4, L2, [R2], 700),
            (S5, L4, [R3], 5),
            (S6, L4, [R1], 900),
            (S2, L2, [R1], 999),
        ),
        raw_features=[{"id": song} for song in (S1, S1, S2, S3, S4, S5, S9)],
    )


@pytest.fixture(scope="module")
def outputs(spark, crawl, tmp_path_factory):
    folder = tmp_path_factory.mktemp("outputs")
    end_to_end.raw_to_genre_profile(spark, crawl, str(folder), strict=True)
    return folder


def read_duration_stats(output_dir, export_name):
    """Return the exported duration statistics by key, read with a plain CSV reader."""
    return {
        next(iter(record.values())): [
            float(record[name]) for name in get_statistic_columns(["duration_ms"])
        ]
        for record in read_csv_folder(output_dir / "exports" / f"{export_name}.csv")
    }


def summary(values, stddev_fn, *quartiles):
    return pytest.approx(
        [mean(values), stddev_fn(values), min(values), *quartiles, max(values)]
    )


def test_artist_deduplication_keeps_first_row(spark, crawl, out_dir):
    artists_df = cleaning.clean_artists(spark, crawl, out_dir).select("id", "followers")
    assert_same_rows(artists_df, [(R1, 5000), (R2, 1000), (R4, 2000)])
    assert len(read_rows(out_dir, "artists_deduplicated")) == 4

    cleaning.clean_artists(spark, crawl, out_dir, min_followers=5000)
    assert read_csv_folder(Path(out_dir, "artist_ids.csv")) == [{"id": R1}]


def test_canonical_editions_are_written_by_descending_market_count(
    spark, crawl, out_dir
):
    cleaning.clean_albums(spark, crawl, out_dir)
    cleaning.albums_by_reach(spark, crawl, out_dir)
    assert [row["id"] for row in read_rows(out_dir, "albums_filtered")] == [L2, L4, L6]
    exported = read_csv_folder(Path(out_dir, "albums_by_reach.csv"))
    assert [record["id"] for record in exported] == [L2, L4, L6]


def test_partial_dates_are_padded_and_invalid_dates_become_null(spark, crawl):
    assert_same_rows(
        catalog.album_entities(spark, crawl).select("id", "release_date"),
        [(key_of(L2), date(1999, 7, 1)), (key_of(L4), None), (key_of(L6), None)],
    )


def test_song_lists_include_songs_without_features(spark, crawl, out_dir):
    cleaning.album_song_lists(spark, crawl, out_dir)
    assert_same_rows(
        [
            record.values()
            for record in read_csv_folder(Path(out_dir, "album_songs.csv"))
        ],
        [(L2, f'["{S1}","{S2}","{S3}","{S4}"]'), (L4, f'["{S5}","{S6}"]')],
    )


@pytest.mark.parametrize(
    ("batches", "expected"), [(0, [[L6, L4], [L2]]), (1, [[L6, L4]])]
)
def test_albums_are_batched_in_reverse_order(spark, crawl, batches, expected):
    batches_df = crawl_planning.capped_album_batches(
        spark, crawl, size=2, batches=batches
    )
    assert sorted(collect_tuples(batches_df)) == list(enumerate(expected))


def test_lookup_batches_contain_only_missing_ids(spark, crawl, out_dir):
    crawl_planning.album_lookup_batches(spark, crawl, out_dir)
    crawl_planning.feature_lookup_batches(spark, crawl, out_dir)
    assert [row["ids"] for row in read_rows(out_dir, "albums_requests")] == [[L6]]
    assert [row["ids"] for row in read_rows(out_dir, "audio_features_requests")] == [
        [S6]
    ]


def test_reachability_follows_directed_edges(spark, crawl):
    reachable_df = network.reachable_artists(spark, crawl).select("id", "hops")
    assert_same_rows(reachable_df, [(R1, 0), (R2, 1), (R3, 1)])


def test_self_links_and_links_to_filtered_out_artists_are_preserved(outputs):
    pairs = [(R1, R2), (R1, R3), (R1, R4), (R2, R2)]
    assert_same_rows(
        [row.values() for row in read_rows(outputs, "catalog/db_artists_artists")],
        [sorted(map(key_of, pair)) for pair in pairs],
    )


def test_album_profiles_use_population_stddev(outputs):
    assert read_duration_stats(outputs, "albums_aggregated") == {
        key_of(L2): summary([100, 200, 400, 700], pstdev, 175, 300, 475),
        key_of(L4): summary([5], pstdev, 5, 5, 5),
    }


def test_artist_profiles_exclude_filtered_out_artists(outputs):
    assert read_duration_stats(outputs, "artists_aggregated") == {
        key_of(R1): summary([100, 200, 400], stdev, 150, 200, 300),
        key_of(R2): summary([100, 700], stdev, 250, 400, 550),
    }


def test_genre_stats_count_song_per_artist_but_genre_mapping_is_deduplicated(outputs):
    assert read_duration_stats(outputs, "genres_aggregated") == {
        genre_key("rock"): summary([100, 100, 200, 400, 700], stdev, 100, 200, 400),
        genre_key("pop"): summary([100, 200, 400], stdev, 150, 200, 300),
    }
    assert len(read_csv_folder(outputs / "exports/songs_genres.csv")) == 7


def test_exports_have_key_columns_followed_by_70_statistic_columns(outputs):
    for export_name, keys in {
        "albums": ["album"],
        "artists": ["id"],
        "genres": ["genre", "n"],
    }.items():
        header = list(
            read_csv_folder(outputs / f"exports/{export_name}_aggregated.csv")[0]
        )
        assert len(header) == len(keys) + 70
        assert header[: len(keys) + 3] == [
            *keys,
            "duration_ms_avg",
            "duration_ms_std",
            "duration_ms_0",
        ]
        assert header[-4:] == ["tempo_25", "tempo_50", "tempo_75", "tempo_100"]


def test_analysis_jobs_can_read_written_catalog(spark, outputs):
    counts_df = (
        profiles.genre_profile(spark, str(outputs / "catalog"))
        .select("genre", "n")
        .distinct()
    )
    assert_same_rows(counts_df, [(genre_key("rock"), 5), (genre_key("pop"), 3)])
