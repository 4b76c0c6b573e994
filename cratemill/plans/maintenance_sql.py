"""DuckDB reference queries for the jobs that merge a crawl into the stored catalog."""

from cratemill.plans.catalog_sql import parse_album_dates_sql
from cratemill.plans.common_sql import (
    ALBUMS_WITH_UUIDS,
    ARTISTS_WITH_UUIDS,
    SONGS_WITH_UUIDS,
    SONG_VALUE_COLUMNS,
    deduplicate_sql,
    id_to_uuid_sql,
    name_to_uuid_sql,
    profile_sql,
)

_INCOMING_SONGS = f"(SELECT id, name, album, {SONG_VALUE_COLUMNS} FROM {deduplicate_sql(SONGS_WITH_UUIDS)})"


def _upsert_sql(table: str, incoming: str) -> str:
    return f"""
    WITH changed AS (FROM {incoming} EXCEPT FROM {table})
    SELECT *, if(id IN (SELECT id FROM {table}), 'updated', 'inserted') AS outcome FROM changed
    UNION ALL
    SELECT *, 'unchanged' FROM {table} ANTI JOIN changed USING (id)"""


UPSERTED_ARTISTS = _upsert_sql(
    "db_artists",
    f"(SELECT id, name, followers FROM {deduplicate_sql(ARTISTS_WITH_UUIDS)})",
)
UPSERTED_ALBUMS = _upsert_sql(
    "db_albums", f"({parse_album_dates_sql(deduplicate_sql(ALBUMS_WITH_UUIDS))})"
)
UPSERTED_SONGS = _upsert_sql("db_songs", _INCOMING_SONGS)

CHANGED_TAGS = f"""
WITH artists AS {deduplicate_sql(ARTISTS_WITH_UUIDS)}, tags AS (
    SELECT DISTINCT artist, {name_to_uuid_sql("name")} AS genre, name
    FROM (SELECT id AS artist, unnest(genres) AS name FROM artists) WHERE name IS NOT NULL
)
SELECT *, 'added' AS outcome FROM tags ANTI JOIN db_artists_genres USING (artist, genre)
UNION
SELECT artist, genre, g.name, 'removed'
FROM (FROM db_artists_genres ANTI JOIN tags USING (artist, genre))
LEFT JOIN db_genres g ON g.id = genre
WHERE artist IN (SELECT id FROM artists)"""


def _changed_credits_sql(incoming: str, entity: str) -> str:
    return f"""
    WITH works AS {deduplicate_sql(incoming)}, credits AS (
        SELECT {id_to_uuid_sql("entry")} AS artist, {entity}
        FROM (SELECT id AS {entity}, unnest(artists) AS entry FROM works) WHERE artist IS NOT NULL
    )
    SELECT *, 'added' AS outcome FROM (FROM credits EXCEPT FROM db_artists_{entity}s)
    UNION ALL
    SELECT *, 'removed' FROM (FROM db_artists_{entity}s EXCEPT FROM credits)
    WHERE {entity} IN (SELECT id FROM works)"""


CHANGED_CREDITS = _changed_credits_sql(SONGS_WITH_UUIDS, "song")
CHANGED_ALBUM_CREDITS = _changed_credits_sql(ALBUMS_WITH_UUIDS, "album")

_STORED_LINKS = """(SELECT DISTINCT least(l.source, l.target) AS source,
    greatest(l.source, l.target) AS target FROM db_artists_artists l)"""

CHANGED_RELATIONS = f"""
WITH artists AS {deduplicate_sql(ARTISTS_WITH_UUIDS)}, listed AS (
    SELECT least(id, other) AS source, greatest(id, other) AS target
    FROM (SELECT id, {id_to_uuid_sql("entry")} AS other
          FROM (SELECT id, unnest(related_artists) AS entry FROM artists))
    WHERE other IS NOT NULL
)
SELECT *, 'added' AS outcome FROM (FROM listed EXCEPT FROM {_STORED_LINKS})
UNION ALL
SELECT *, 'removed' FROM (FROM {_STORED_LINKS} EXCEPT FROM listed)
WHERE source IN (SELECT id FROM artists) AND target IN (SELECT id FROM artists)"""

_NEW_GENRES = f"""
SELECT DISTINCT name, 'added' AS outcome
FROM (SELECT unnest(genres) AS name FROM {deduplicate_sql(ARTISTS_WITH_UUIDS)})
WHERE name IS NOT NULL AND {name_to_uuid_sql("name")} NOT IN (SELECT id FROM db_genres)"""

MERGE_COUNTS = " UNION ALL ".join(
    f"""SELECT *, stored + added - removed AS total FROM (
        SELECT '{name}' AS table_name,
            (SELECT count(*) FROM (SELECT DISTINCT * FROM {stored_table})) AS stored,
            count(*) FILTER (outcome IN ('added', 'inserted')) AS added,
            count(*) FILTER (outcome = 'updated') AS updated,
            count(*) FILTER (outcome = 'removed') AS removed
        FROM ({outcomes_query}))"""
    for name, stored_table, outcomes_query in [
        ("artists", "db_artists", UPSERTED_ARTISTS),
        ("albums", "db_albums", UPSERTED_ALBUMS),
        ("songs", "db_songs", UPSERTED_SONGS),
        ("genres", "db_genres", _NEW_GENRES),
        ("artists_albums", "db_artists_albums", CHANGED_ALBUM_CREDITS),
        ("artists_songs", "db_artists_songs", CHANGED_CREDITS),
        ("artists_genres", "db_artists_genres", CHANGED_TAGS),
        ("artists_artists", _STORED_LINKS, CHANGED_RELATIONS),
    ]
)

_SONGS_OF_AFFECTED_ALBUMS = f"""(
    FROM ({UPSERTED_SONGS}) WHERE album IN (
        SELECT album FROM {_INCOMING_SONGS}
        UNION SELECT album FROM db_songs SEMI JOIN {_INCOMING_SONGS} USING (id)))"""

REFRESHED_ALBUM_PROFILES = profile_sql(_SONGS_OF_AFFECTED_ALBUMS, "album", "stddev_pop")
