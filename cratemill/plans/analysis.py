"""Analytics jobs over the stored catalog's songs, artists and genres."""

from pyspark.sql import DataFrame, SparkSession

from cratemill.operators import credits, genres
from cratemill.operators.affinity import compute_link_affinity
from cratemill.plans.profiles import MEMBERSHIP_TABLES, GENRE_CREDIT_TABLES
from cratemill.sources.tables import read_tables
from cratemill.sources.workspace import Workspace


def song_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Denormalize each song with its album, artists and genres. Writes ``song_details``."""
    workspace = Workspace(spark, data_dir, out_dir)
    table_names = (
        "songs",
        "albums",
        "artists",
        "artists_songs",
        "artists_genres",
        "genres",
    )
    details = credits.build_song_details(
        *(workspace.read(f"db_{name}") for name in table_names)
    )
    return workspace.write("song_details", details)


def artist_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of artists credited together, with their shared song and album counts."""
    tables = read_tables(spark, data_dir, "db_artists", "db_artists_songs", "db_songs")
    return credits.find_collaborations(*tables)


def artist_discography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each artist's releases, release date range, and own and guest song counts."""
    table_names = (
        "db_artists",
        "db_albums",
        "db_songs",
        "db_artists_albums",
        "db_artists_songs",
    )
    return credits.build_discography(*read_tables(spark, data_dir, *table_names))


def related_artist_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each related-artist link by shared neighbours, shared genres and audio distance."""
    table_names = (
        "artists_artists",
        "artists",
        "artists_genres",
        "artists_songs",
        "songs",
    )
    return compute_link_affinity(
        *read_tables(spark, data_dir, *(f"db_{name}" for name in table_names))
    )


def repeated_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recordings duplicated under several song ids, and pick the canonical id for each."""
    tables = read_tables(spark, data_dir, "db_songs", "db_artists_songs")
    return credits.find_duplicate_recordings(*tables)


def genre_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's distribution of categorical features: key, mode and time signature."""
    return genres.compute_category_shares(
        *read_tables(spark, data_dir, *MEMBERSHIP_TABLES)
    )


def genre_measure_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each audio measure and membership in each genre."""
    return genres.compute_membership_correlation(
        *read_tables(spark, data_dir, *MEMBERSHIP_TABLES)
    )


def genre_outlier_songs(
    spark: SparkSession, data_dir: str, *, fence: float = 3.0
) -> DataFrame:
    """Find songs more than ``fence`` IQRs outside their genre's quartiles on any measure."""
    return genres.find_outlier_songs(
        *read_tables(spark, data_dir, *MEMBERSHIP_TABLES), fence
    )


def similar_genres(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Find the ``count`` most similar genres to each genre by audio measures."""
    return genres.find_similar_genres(
        *read_tables(spark, data_dir, *MEMBERSHIP_TABLES), count
    )


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the artists shared by each pair of genres."""
    return genres.compute_cooccurrence(
        *read_tables(spark, data_dir, "db_artists_genres", "db_genres")
    )


def top_artists_per_genre(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """List each genre's most followed artists, with their song counts."""
    table_names = (
        "db_artists",
        "db_artists_genres",
        "db_genres",
        "db_artists_songs",
        "db_songs",
    )
    return genres.rank_top_artists(*read_tables(spark, data_dir, *table_names), count)


def genre_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the genre profile's quartiles in a single pass, with a rank error of at most 0.01."""
    return genres.approximate_quartiles(
        *read_tables(spark, data_dir, *GENRE_CREDIT_TABLES)
    )


def genre_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct song, album and artist counts in each genre's credits."""
    return genres.approximate_reach(*read_tables(spark, data_dir, *GENRE_CREDIT_TABLES))
