"""Normalize cleaned rows with source ids into the eight catalog tables with UUID keys.

Rows and array elements with malformed ids are dropped; ``find_malformed_ids`` reports them.
Credits and links are kept even if they reference an artist that was dropped during cleaning.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratemill.functions.dates import parse_release_date
from cratemill.functions.keys import id_to_uuid, is_source_id, name_to_uuid
from cratemill.operators.dedup import arrival_order
from cratemill.schemas import CATALOG_SCHEMAS
from cratemill.sources.scratch import materialize

# The required id columns and the array column of referenced ids for each entity kind.
REQUIRED_IDS = {"artists": ("id",), "albums": ("id",), "songs": ("id", "album")}
LISTED_IDS = {"artists": "related_artists", "albums": "artists", "songs": "artists"}


class MalformedIdError(ValueError):
    """Raised in strict mode when a source id cannot be converted to a UUID."""


def filter_valid_ids(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the rows in which all ``columns`` hold well-formed source ids."""
    for column in columns:
        df = df.filter(is_source_id(column))
    return df


def convert_ids_to_uuids(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert the source ids in ``columns`` to UUIDs, dropping rows with malformed ids."""
    return filter_valid_ids(df, columns).withColumns(
        {c: id_to_uuid(c) for c in columns}
    )


def normalize_release_dates(albums: DataFrame) -> DataFrame:
    """Parse the ``release_date`` string into a date, or null if it is invalid."""
    return albums.withColumn("release_date", parse_release_date(F.col("release_date")))


def artist_entities(artists: DataFrame) -> DataFrame:
    """Build the catalog's artists table."""
    return convert_ids_to_uuids(artists, REQUIRED_IDS["artists"]).select(
        *CATALOG_SCHEMAS["artists"].names
    )


def album_entities(albums: DataFrame) -> DataFrame:
    """Build the catalog's albums table, with parsed release dates."""
    with_dates = normalize_release_dates(albums)
    return convert_ids_to_uuids(with_dates, REQUIRED_IDS["albums"]).select(
        *CATALOG_SCHEMAS["albums"].names
    )


def song_entities(songs: DataFrame) -> DataFrame:
    """Build the catalog's songs table from songs already joined with their features."""
    return convert_ids_to_uuids(songs, REQUIRED_IDS["songs"]).select(
        *CATALOG_SCHEMAS["songs"].names
    )


def artist_album_bridge(albums: DataFrame) -> DataFrame:
    """Return one row per artist credit on an album, including duplicates."""
    return _build_link_table(albums, "albums", "album", "artist").select(
        "artist", "album"
    )


def artist_song_bridge(songs: DataFrame) -> DataFrame:
    """Return one row per artist credit on a song, including duplicates."""
    return _build_link_table(songs, "songs", "song", "artist").select("artist", "song")


def artist_genre_bridge(artists: DataFrame) -> DataFrame:
    """Return one row per genre tag of an artist, including duplicates."""
    return extract_genre_tags(convert_ids_to_uuids(artists, ["id"])).select(
        "artist", "genre"
    )


def genre_dimension(artists: DataFrame) -> DataFrame:
    """Build the catalog's genres table: each distinct genre name on an artist, with its key."""
    genre_names = (
        extract_genre_tags(filter_valid_ids(artists, ["id"])).select("name").distinct()
    )
    return genre_names.select(name_to_uuid("name").alias("id"), "name")


def undirected_edges(artists: DataFrame) -> DataFrame:
    """Return the distinct pairs of related artists, smaller UUID first, including self-loops."""
    links = _build_link_table(artists, "artists", "one", "other")
    pairs = links.selectExpr(
        "least(one, other) AS source", "greatest(one, other) AS target"
    )
    return pairs.distinct()


def extract_genre_tags(artists: DataFrame) -> DataFrame:
    """Explode the non-null ``genres`` into rows of ``artist``, ``genre`` key and genre ``name``."""
    tags = artists.selectExpr("id AS artist", "explode(genres) AS name").filter(
        "name IS NOT NULL"
    )
    return tags.select("artist", name_to_uuid("name").alias("genre"), "name")


# Maps each catalog table to its source entity kind and builder function.
CATALOG_BUILDERS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "artists": ("artists", artist_entities),
    "albums": ("albums", album_entities),
    "songs": ("songs", song_entities),
    "genres": ("artists", genre_dimension),
    "artists_albums": ("albums", artist_album_bridge),
    "artists_songs": ("songs", artist_song_bridge),
    "artists_genres": ("artists", artist_genre_bridge),
    "artists_artists": ("artists", undirected_edges),
}


def find_malformed_ids(rows: DataFrame, kind: str) -> DataFrame:
    """Return every null or malformed id in cleaned rows, with the row ``id`` and the ``field``."""
    array_column = LISTED_IDS[kind]
    fields = [f"'{column}', array({column})" for column in REQUIRED_IDS[kind]] + [
        f"'{array_column}', {array_column}"
    ]
    stacked = rows.selectExpr(
        "id", f"stack({len(fields)}, {', '.join(fields)}) AS (field, ids)"
    )
    exploded = stacked.selectExpr(
        f"'{kind}' AS kind", "id", "field", "explode(ids) AS value"
    )
    return exploded.filter(~is_source_id("value"))


def require_no_malformed_ids(malformed: DataFrame) -> None:
    """Raise ``MalformedIdError`` with an example if ``find_malformed_ids`` returned any rows."""
    for row in malformed.take(1):
        raise MalformedIdError(
            f"{row.field} of {row.kind} row {row.id!r} holds the malformed id {row.value!r}"
        )


def colliding_ids(rows: DataFrame, kind: str) -> DataFrame:
    """Return the cleaned rows whose ``uuid`` collides with that of an earlier row, ``kept_id``.

    Colliding ids differ only in their last character, so a hash of the prefix selects the few rows
    that need to be shuffled. At most 16 distinct ids share a UUID, which bounds the window size.
    """
    with_prefix_hash = rows.withColumn("_stem", F.xxhash64(F.substring("id", 1, 21)))
    duplicate_hashes = materialize(
        with_prefix_hash.groupBy("_stem").count().filter("count > 1").select("_stem")
    )
    candidates = with_prefix_hash.join(duplicate_hashes, "_stem", "left_semi")
    with_uuid = filter_valid_ids(candidates, REQUIRED_IDS[kind]).withColumn(
        "uuid", id_to_uuid("id")
    )
    earliest_id = F.first("id").over(
        Window.partitionBy("uuid").orderBy(*arrival_order(rows))
    )
    with_kept_id = with_uuid.select(
        F.lit(kind).alias("kind"), "id", "uuid", earliest_id.alias("kept_id")
    )
    return with_kept_id.filter("id != kept_id")


def _build_link_table(
    rows: DataFrame, kind: str, source_column: str, target_column: str
) -> DataFrame:
    with_uuids = convert_ids_to_uuids(rows, REQUIRED_IDS[kind])
    links = with_uuids.select(
        F.col("id").alias(source_column),
        F.explode(LISTED_IDS[kind]).alias(target_column),
    )
    return convert_ids_to_uuids(links, [target_column])
