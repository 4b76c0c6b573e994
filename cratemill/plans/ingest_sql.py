"""DuckDB reference queries for the ingest jobs."""

import json

from cratemill.plans.common_sql import USABLE_RESPONSES, deduplicate_sql
from cratemill.schemas import FEATURES_SCHEMA

_CREDITED_ITEM_SCHEMA = {
    "id": "VARCHAR",
    "name": "VARCHAR",
    "artists": [{"id": "VARCHAR"}],
}
_ARTIST_SCHEMA = {
    "id": "VARCHAR",
    "name": "VARCHAR",
    "followers": {"total": "BIGINT"},
    "genres": ["VARCHAR"],
}
_ALBUM_SCHEMA = _CREDITED_ITEM_SCHEMA | {
    "album_type": "VARCHAR",
    "release_date": "VARCHAR",
    "total_tracks": "INT",
    "available_markets": ["VARCHAR"],
}
_TRACK_SCHEMA = _CREDITED_ITEM_SCHEMA | {
    "duration_ms": "BIGINT",
    "explicit": "BOOLEAN",
    "disc_number": "INT",
    "track_number": "INT",
}
_FEATURES_SCHEMA = {"id": "VARCHAR"} | {
    field.name: field.dataType.simpleString() for field in FEATURES_SCHEMA
}


def _entries(json_expr: str, entry_schema: dict) -> str:
    """Build SQL that parses a JSON array and drops its null entries."""
    array_expr = f"from_json({json_expr}, '{json.dumps([entry_schema])}')"
    return f"coalesce([entry FOR entry IN {array_expr} IF entry IS NOT NULL], [])"


def _explode_entries_sql(endpoint: str, entries_expr: str) -> str:
    """Build SQL that explodes an array in each usable response into ``e`` and its ``position``."""
    return f"""(SELECT seq, request_id, unnest(entries) AS e,
            (generate_subscripts(entries, 1) - 1)::INT AS position
        FROM (SELECT *, {entries_expr} AS entries
              FROM {USABLE_RESPONSES} WHERE endpoint = '{endpoint}'))"""


_RELATED_ARTISTS = _entries("doc->'artists'", _ARTIST_SCHEMA)

ARTIST_MENTIONS = f"""(SELECT seq, position, e.id, e.name, e.followers.total AS followers, e.genres
    FROM ({_explode_entries_sql("artist", _entries("json_array(doc)", _ARTIST_SCHEMA))}
          UNION ALL {_explode_entries_sql("related_artists", _RELATED_ARTISTS)}))"""

INGESTED_ARTISTS = f"""
SELECT r.seq, d.id, d.name, d.followers, d.genres, [a.id FOR a IN {_RELATED_ARTISTS}] AS related_artists
FROM {USABLE_RESPONSES} r
JOIN {deduplicate_sql(ARTIST_MENTIONS, "seq, position")} d ON d.id = r.request_id
WHERE r.endpoint = 'related_artists'"""

INGESTED_ALBUMS = f"""
SELECT seq, position, e.id, e.name, [a.id FOR a IN e.artists] AS artists, e.album_type AS type,
    e.release_date, e.total_tracks, e.available_markets AS markets
FROM {_explode_entries_sql("artist_albums", _entries("doc->'items'", _ALBUM_SCHEMA))}"""

INGESTED_SONGS = f"""
WITH track_lists AS (
    SELECT seq, position AS list_no, e.id AS album,
        {_entries("e.tracks->'items'", _TRACK_SCHEMA)} AS tracks
    FROM {_explode_entries_sql("albums", _entries("doc->'albums'", {"id": "VARCHAR", "tracks": "JSON"}))}
    UNION ALL
    SELECT seq, 0, request_id, {_entries("doc->'items'", _TRACK_SCHEMA)}
    FROM {USABLE_RESPONSES} WHERE endpoint = 'album_tracks'
), tracks AS (
    SELECT seq, list_no, album, unnest(tracks) AS t, generate_subscripts(tracks, 1) AS track_no
    FROM track_lists
)
SELECT seq, (row_number() OVER (PARTITION BY seq ORDER BY list_no, track_no) - 1)::INT AS position,
    t.id, t.name, album, [a.id FOR a IN t.artists] AS artists,
    t.duration_ms, t.explicit, t.disc_number, t.track_number
FROM tracks"""

INGESTED_FEATURES = f"""
SELECT seq, position, e.*
FROM {_explode_entries_sql("audio_features", _entries("doc->'audio_features'", _FEATURES_SCHEMA))}"""
