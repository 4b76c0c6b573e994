"""End-to-end jobs that run multiple pipeline stages.

Each job validates its inputs first and writes every stage under ``out_dir``. A rerun with the same
``out_dir`` resumes from the first incomplete stage, unless the inputs or settings have changed.

Outputs go to the ``raw``, ``clean``, ``quarantine``, ``catalog`` and ``exports`` directories. The
catalog is written both as ``db_<name>.parquet`` for the analysis jobs and as ``<name>.csv`` for
loading into a database.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cratemill.operators import cleaning, normalize, profiles, replay
from cratemill.operators.audits import count_table_rows, union_reports
from cratemill.operators.cleaning import CRAWLED_ALBUM_TYPES, MIN_FOLLOWERS
from cratemill.operators.flatten import (
    SELF_CONTAINED_KINDS,
    identified_rows,
    parse_nested_artists,
    parse_nested_rows,
)
from cratemill.operators.statistics import by_measure
from cratemill.plans.catalog import get_cleaned_rows
from cratemill.plans.profiles import EXPORTS
from cratemill.schemas import CATALOG_SCHEMAS, RAW_TABLES
from cratemill.session import PARQUET_COMPRESSION_CONF, preferring
from cratemill.sources.responses import get_malformed_responses
from cratemill.sources.stages import StageRunner
from cratemill.sources.workspace import map_concurrently, run_concurrently

_KINDS = ("artists", "albums", "songs")


def write_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
    min_followers: int = MIN_FOLLOWERS,
) -> DataFrame:
    """Clean and normalize the raw tables into the eight catalog tables, and return row counts."""
    runner = StageRunner(
        spark, data_dir, out_dir, RAW_TABLES, ["catalog", min_followers]
    )
    with preferring(spark, PARQUET_COMPRESSION_CONF):
        catalog = _normalize(runner, _clean(runner, min_followers), strict)
    return count_table_rows(catalog)


def raw_to_genre_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
    min_followers: int = MIN_FOLLOWERS,
) -> DataFrame:
    """Build the catalog and its four exports from the raw tables, and return the genre profile.

    When several ids map to the same UUID, only the earliest is kept so catalog keys stay unique.
    """
    runner = StageRunner(
        spark, data_dir, out_dir, RAW_TABLES, ["analysis", min_followers]
    )
    with preferring(spark, PARQUET_COMPRESSION_CONF):
        cleaned = _drop_uuid_collisions(runner, _clean(runner, min_followers))
        exports = _analyze(runner, _normalize(runner, cleaned, strict))
    return by_measure(exports["genres_aggregated"], ["genre"])


def responses_to_album_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build profiles of the canonical album editions from raw responses, keyed by source id."""
    runner = StageRunner(spark, data_dir, out_dir, ["responses"], ["albums"])
    responses = runner.workspace.read("responses")
    parsed_responses = runner.table(
        "raw/parsed_responses", lambda: parse_nested_rows(responses)
    )
    runner.table(
        "quarantine/responses", lambda: get_malformed_responses(parsed_responses)
    )
    raw_tables = map_concurrently(
        spark,
        SELF_CONTAINED_KINDS,
        lambda kind: runner.table(
            f"raw/{kind}", lambda: identified_rows(parsed_responses, kind)
        ),
    )

    def build_songs() -> DataFrame:
        merged = cleaning.merge_raw_songs(raw_tables["songs"], raw_tables["features"])
        return cleaning.filter_by_parent(
            merged, cleaning.clean_raw_albums(raw_tables["albums"]), "album"
        )

    songs = runner.table("clean/songs", build_songs)
    album_profiles = runner.publish(
        "exports/albums_aggregated", lambda: profiles.album_profile(songs)
    )
    return by_measure(album_profiles, ["album"])


def replay_whole_crawl(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
    min_followers: int = MIN_FOLLOWERS,
    types: Sequence[str] = CRAWLED_ALBUM_TYPES,
) -> DataFrame:
    """Replay the four crawls from raw responses, then build the catalog and its four exports.

    Artists are traversed from the seed artist. Albums are limited to those listed for the cleaned
    artists, songs to the cleaned albums, and features to the remaining songs. Returns the row count
    of each of the twelve outputs.
    """
    runner = StageRunner(
        spark, data_dir, out_dir, ["responses"], ["replay", min_followers, *types]
    )
    with preferring(spark, PARQUET_COMPRESSION_CONF):
        cleaned = _drop_uuid_collisions(
            runner, _replay_crawls(runner, min_followers, types)
        )
        catalog = _normalize(runner, cleaned, strict)
        return count_table_rows({**catalog, **_analyze(runner, catalog)})


def _replay_crawls(
    runner: StageRunner, min_followers: int, types: Sequence[str]
) -> dict[str, DataFrame]:
    responses = runner.workspace.read("responses")
    parsed_artist_responses, parsed_responses, last_page_offsets = run_concurrently(
        runner.spark,
        lambda: runner.table(
            "raw/parsed_artist_responses", lambda: parse_nested_artists(responses)
        ),
        lambda: runner.table(
            "raw/parsed_responses", lambda: parse_nested_rows(responses)
        ),
        lambda: runner.table(
            "raw/last_pages", lambda: replay.get_last_page_offsets(responses)
        ),
    )
    malformed = get_malformed_responses(parsed_artist_responses).union(
        get_malformed_responses(parsed_responses)
    )
    runner.table("quarantine/responses", lambda: malformed)

    def replay_artists() -> DataFrame:
        raw_artists = identified_rows(parsed_artist_responses, "artists")
        reachable = replay.filter_reachable_artists(
            raw_artists, replay.get_seed_artists(responses)
        )
        return cleaning.clean_raw_artists(reachable, min_followers)

    def replay_albums() -> DataFrame:
        album_pages = replay.filter_reachable_pages(
            parsed_responses, last_page_offsets, "artist_albums", artists
        )
        in_scope = cleaning.filter_albums_by_type(
            identified_rows(album_pages, "albums"), types
        )
        return cleaning.clean_raw_albums(in_scope)

    def replay_songs() -> DataFrame:
        track_pages = replay.filter_reachable_pages(
            parsed_responses, last_page_offsets, "album_tracks", albums
        )
        tracks = identified_rows(
            parsed_responses.filter("endpoint = 'albums'").union(track_pages), "songs"
        )
        in_scope = cleaning.filter_by_parent(tracks, albums, "album")
        return cleaning.merge_raw_songs(
            in_scope, identified_rows(parsed_responses, "features")
        )

    artists = runner.table("clean/artists", replay_artists)
    albums = runner.table("clean/albums", replay_albums)
    return {
        "artists": artists,
        "albums": albums,
        "songs": runner.table("clean/songs", replay_songs),
    }


def _clean(runner: StageRunner, min_followers: int) -> dict[str, DataFrame]:
    workspace = runner.workspace

    def clean_table(kind: str) -> DataFrame:
        return runner.table(
            f"clean/{kind}", lambda: get_cleaned_rows(workspace, kind, min_followers)
        )

    return map_concurrently(workspace.spark, _KINDS, clean_table)


def _drop_uuid_collisions(
    runner: StageRunner, cleaned: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Quarantine and drop the ids whose UUID collides with that of an earlier id.

    Collisions are rare, so they are found on a narrow projection and removed with an anti join,
    which avoids shuffling full rows by UUID.
    """

    def drop_collisions(kind: str) -> DataFrame:
        find_collisions = partial(normalize.colliding_ids, cleaned[kind], kind)
        colliding_ids = runner.table(
            f"quarantine/{kind}_colliding_ids", find_collisions
        )
        return cleaned[kind].join(colliding_ids, "id", "left_anti")

    return map_concurrently(runner.spark, cleaned, drop_collisions)


def _normalize(
    runner: StageRunner, cleaned: Mapping[str, DataFrame], strict: bool
) -> dict[str, DataFrame]:
    malformed = runner.table(
        "quarantine/malformed_ids",
        lambda: union_reports(
            normalize.find_malformed_ids(cleaned[kind], kind) for kind in cleaned
        ),
    )
    if strict:
        normalize.require_no_malformed_ids(malformed)

    def write_and_export(name: str) -> DataFrame:
        kind, build = normalize.CATALOG_BUILDERS[name]
        table = runner.table(f"catalog/db_{name}", lambda: build(cleaned[kind]))
        runner.export(f"catalog/{name}", lambda: table)
        return table

    return map_concurrently(runner.spark, CATALOG_SCHEMAS, write_and_export)


def _analyze(
    runner: StageRunner, catalog: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    def publish_export(name: str) -> DataFrame:
        compute, input_tables = EXPORTS[name]
        inputs = [catalog[table.removeprefix("db_")] for table in input_tables]
        return runner.publish(f"exports/{name}", lambda: compute(*inputs))

    return map_concurrently(runner.spark, EXPORTS, publish_export)
