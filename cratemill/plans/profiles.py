"""Jobs that compute audio-feature profiles of the stored catalog.

A profile contains the mean, standard deviation and exact quartiles of ten measures. Exports are in
wide format, with one row per group and seventy statistics, and are written as both a table and CSV.
The jobs return the same values in long format, with one row per group and measure.
"""

from pyspark.sql import DataFrame, SparkSession

from cratemill.operators import profiles
from cratemill.operators.statistics import by_measure
from cratemill.sources.tables import read_tables
from cratemill.sources.workspace import Workspace

# Input tables for genre credits and genre memberships, in the operators' argument order.
GENRE_CREDIT_TABLES = (
    "db_songs",
    "db_artists",
    "db_artists_songs",
    "db_artists_genres",
)
MEMBERSHIP_TABLES = ("db_songs", "db_artists_songs", "db_artists_genres", "db_genres")

# Maps each of the four standard exports to its operator and input tables.
EXPORTS = {
    "albums_aggregated": (profiles.album_profile, ("db_songs",)),
    "artists_aggregated": (
        profiles.artist_profile,
        ("db_artists", "db_artists_songs", "db_songs"),
    ),
    "genres_aggregated": (profiles.genre_profile, GENRE_CREDIT_TABLES),
    "songs_genres": (
        profiles.song_genres,
        ("db_artists_songs", "db_artists_genres", "db_genres"),
    ),
}


def album_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile each album over its songs. Exports ``albums_aggregated``."""
    return by_measure(
        _export(Workspace(spark, data_dir, out_dir), "albums_aggregated"), ["album"]
    )


def artist_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile each artist over their credited songs. Exports ``artists_aggregated``."""
    return by_measure(
        _export(Workspace(spark, data_dir, out_dir), "artists_aggregated"), ["id"]
    )


def genre_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile each genre over its artists' song credits. Exports ``genres_aggregated``."""
    exported_df = _export(Workspace(spark, data_dir, out_dir), "genres_aggregated")
    return by_measure(exported_df, ["genre"])


def song_genres(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map songs to the names of their artists' genres. Exports ``songs_genres``."""
    return _export(Workspace(spark, data_dir, out_dir), "songs_genres")


def genre_profile_by_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each genre, counting a song once even if several of its artists have that genre."""
    tables = read_tables(spark, data_dir, *MEMBERSHIP_TABLES)
    return by_measure(profiles.profile_genres_by_song(*tables), ["genre"])


def release_year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile songs by release year and album type to show audio-feature trends over time."""
    tables = read_tables(spark, data_dir, "db_songs", "db_albums")
    return by_measure(profiles.profile_release_years(*tables), ["release_year", "type"])


def _export(workspace: Workspace, name: str) -> DataFrame:
    operator, table_names = EXPORTS[name]
    return workspace.publish(name, operator(*map(workspace.read, table_names)))
