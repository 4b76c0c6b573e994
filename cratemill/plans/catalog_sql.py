"""DuckDB SQL equivalents of the jobs that build the eight catalog tables."""

from cratemill.plans.common_sql import (
    ALBUMS_WITH_UUIDS,
    ARTISTS_WITH_UUIDS,
    SONGS_WITH_UUIDS,
    SONG_VALUE_COLUMNS,
    id_to_uuid_sql,
    is_source_id_sql,
    name_to_uuid_sql,
)


def parse_album_dates_sql(albums: str) -> str:
    """Build a query selecting the catalog columns of ``albums``, with parsed release dates."""
    return rf"""
    SELECT id, name, type,
        CASE WHEN regexp_full_match(release_date, '\d\d\d\d(-\d\d)?(-\d\d)?')
              AND day BETWEEN DATE '1677-09-22' AND DATE '2262-04-11' THEN day END AS release_date,
        total_tracks
    FROM (SELECT *, try_cast(left(release_date || '-01-01', 10) AS DATE) AS day FROM {albums})"""


def _explode_links_sql(source: str, array_column: str) -> str:
    """Build a subquery exploding an id array into ``(id, linked)`` rows.

    ``linked`` is the UUID of the array element. Malformed elements are dropped.
    """
    return f"""(SELECT id, {id_to_uuid_sql("entry")} AS linked
        FROM (SELECT id, unnest({array_column}) AS entry FROM {source}) WHERE {is_source_id_sql("entry")})"""


_TAGS = f"(FROM (SELECT id, unnest(genres) AS tag FROM {ARTISTS_WITH_UUIDS}) WHERE tag IS NOT NULL)"

ARTIST_ENTITIES = f"SELECT id, name, followers FROM {ARTISTS_WITH_UUIDS}"
SONG_ENTITIES = f"SELECT id, name, album, {SONG_VALUE_COLUMNS} FROM {SONGS_WITH_UUIDS}"
ALBUM_ENTITIES = parse_album_dates_sql(ALBUMS_WITH_UUIDS)
GENRE_DIMENSION = (
    f"SELECT DISTINCT {name_to_uuid_sql('tag')} AS id, tag AS name FROM {_TAGS}"
)
ARTIST_GENRE_BRIDGE = (
    f"SELECT id AS artist, {name_to_uuid_sql('tag')} AS genre FROM {_TAGS}"
)
ARTIST_ALBUM_BRIDGE = f"SELECT linked AS artist, id AS album FROM {_explode_links_sql(ALBUMS_WITH_UUIDS, 'artists')}"
ARTIST_SONG_BRIDGE = f"SELECT linked AS artist, id AS song FROM {_explode_links_sql(SONGS_WITH_UUIDS, 'artists')}"

UNDIRECTED_EDGES = f"""
SELECT DISTINCT least(id, linked) AS source, greatest(id, linked) AS target
FROM {_explode_links_sql(ARTISTS_WITH_UUIDS, "related_artists")}"""
