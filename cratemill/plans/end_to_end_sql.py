"""DuckDB reference queries for the multi-stage jobs."""

from cratemill.plans import catalog_sql, ingest_sql
from cratemill.plans.common_sql import (
    ARTISTS_WITH_UUIDS,
    SONGS_WITH_UUIDS,
    best_editions_sql,
    deduplicate_sql,
    id_to_uuid_sql,
    name_to_uuid_sql,
    profile_sql,
)

_CATALOG = {
    "artists": catalog_sql.ARTIST_ENTITIES,
    "albums": catalog_sql.ALBUM_ENTITIES,
    "songs": catalog_sql.SONG_ENTITIES,
    "genres": catalog_sql.GENRE_DIMENSION,
    "artists_albums": catalog_sql.ARTIST_ALBUM_BRIDGE,
    "artists_songs": catalog_sql.ARTIST_SONG_BRIDGE,
    "artists_genres": catalog_sql.ARTIST_GENRE_BRIDGE,
    "artists_artists": catalog_sql.UNDIRECTED_EDGES,
}

CATALOG_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({query})"
    for name, query in _CATALOG.items()
)

_CRAWLED_GENRE_CREDITS = f"""(SELECT {name_to_uuid_sql("tag")} AS genre, credits.*
    FROM (SELECT *, unnest(artists) AS entry FROM {deduplicate_sql(SONGS_WITH_UUIDS)}) credits
    JOIN (SELECT id AS artist, unnest(genres) AS tag FROM {deduplicate_sql(ARTISTS_WITH_UUIDS)})
      ON artist = {id_to_uuid_sql("entry")}
    WHERE tag IS NOT NULL)"""

CRAWLED_GENRE_PROFILE = profile_sql(
    _CRAWLED_GENRE_CREDITS, "genre", "stddev_samp", counted=True
)


def _deduplicate_ingested_sql(query: str) -> str:
    return deduplicate_sql(f"({query}) WHERE id IS NOT NULL", "seq, position")


_LANDED_ALBUMS = best_editions_sql(
    _deduplicate_ingested_sql(ingest_sql.INGESTED_ALBUMS), "seq, position"
)
_LANDED_SONGS = f"""(
    FROM {_deduplicate_ingested_sql(ingest_sql.INGESTED_SONGS)}
    JOIN {_deduplicate_ingested_sql(ingest_sql.INGESTED_FEATURES)} USING (id)
    WHERE album IN (SELECT id FROM {_LANDED_ALBUMS}))"""

LANDED_ALBUM_PROFILE = profile_sql(_LANDED_SONGS, "album", "stddev_pop")
