"""DuckDB SQL equivalents of the crawl planning jobs."""

from cratemill.plans.common_sql import (
    IS_USABLE,
    CLEANED_ALBUM_ROWS,
    CLEANED_ARTIST_ROWS,
    USABLE_RESPONSES,
)
from cratemill.plans.ingest_sql import ARTIST_MENTIONS

NEXT_PAGES = f"""
WITH usable AS {USABLE_RESPONSES}, announced AS (
    SELECT endpoint, request_id, coalesce(page_offset, 0) + 50 AS page_offset
    FROM usable WHERE endpoint IN ('artist_albums', 'album_tracks') AND (doc->>'next') <> ''
    UNION
    SELECT 'album_tracks', album->>'id', 50
    FROM (SELECT unnest(doc->'$.albums[*]') AS album FROM usable WHERE endpoint = 'albums')
    WHERE (album->>'id') IS NOT NULL AND (album->>'$.tracks.next') <> ''
)
FROM announced EXCEPT SELECT endpoint, request_id, coalesce(page_offset, 0) FROM usable"""

PENDING_ARTISTS = f"""
SELECT id, count(*) AS mentions, min(seq) AS first_seq FROM {ARTIST_MENTIONS}
WHERE id IS NOT NULL
  AND id NOT IN (SELECT request_id FROM {USABLE_RESPONSES} WHERE endpoint = 'related_artists')
GROUP BY id"""

FAILED_REQUESTS = f"""
SELECT endpoint, request_id, page_offset, count(*) AS attempts, max(seq) AS last_seq,
    arg_max(status, seq) AS last_status
FROM responses GROUP BY endpoint, request_id, page_offset HAVING NOT bool_or({IS_USABLE})"""

UNAVAILABLE_IDS = f"""
WITH lookups AS (
    SELECT endpoint, string_split(request_id, ',') AS ids,
        json_type(json_extract(doc, endpoint), '$[*]') AS answers
    FROM {USABLE_RESPONSES} WHERE endpoint IN ('albums', 'audio_features')
)
SELECT endpoint, id, count(*) AS null_answers
FROM (SELECT endpoint, unnest(ids) AS id, unnest(answers) AS answer
      FROM lookups WHERE len(ids) = len(answers))
GROUP BY endpoint, id HAVING bool_and(answer = 'NULL')"""

ALBUM_LIST_REQUESTS = f"""
SELECT 'artist_albums' AS endpoint, id AS request_id, 0 AS page_offset
FROM (SELECT id FROM {CLEANED_ARTIST_ROWS} EXCEPT SELECT unnest(artists) FROM raw_albums)"""

ALBUM_LOOKUP_BATCHES = f"""
SELECT a.id, (row_number() OVER (ORDER BY a.id) - 1) // 20 AS batch
FROM {CLEANED_ALBUM_ROWS} a ANTI JOIN raw_songs s ON s.album = a.id"""

FEATURE_LOOKUP_BATCHES = """
SELECT id, (row_number() OVER (ORDER BY id) - 1) // 50 AS batch
FROM (SELECT id FROM raw_songs EXCEPT SELECT id FROM raw_features)"""

ALBUM_BATCHES = f"""
SELECT place // 20 AS batch, list(id ORDER BY place) AS ids
FROM (SELECT id, row_number() OVER (ORDER BY len(markets), seq DESC) - 1 AS place
      FROM {CLEANED_ALBUM_ROWS})
GROUP BY batch"""

CAPPED_ALBUM_BATCHES = f"FROM ({ALBUM_BATCHES}) WHERE batch < 13050"

# For each stage, the queries for its target keys and for the keys it has already fetched.
_STAGES = {
    "artists": (
        "SELECT unnest(related_artists) FROM raw_artists",
        "SELECT id FROM raw_artists",
    ),
    "albums": (
        f"SELECT id FROM {CLEANED_ARTIST_ROWS}",
        "SELECT unnest(artists) FROM raw_albums",
    ),
    "songs": (f"SELECT id FROM {CLEANED_ALBUM_ROWS}", "SELECT album FROM raw_songs"),
    "features": ("SELECT id FROM raw_songs", "SELECT id FROM raw_features"),
}

INGEST_PROGRESS = " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, (SELECT count(*) FROM raw_{stage}) AS written,
        count(DISTINCT w.id) AS wanted, count(DISTINCT w.id) FILTER (d.id IS NULL) AS pending
    FROM ({target_keys}) w(id) LEFT JOIN (SELECT DISTINCT * FROM ({fetched_keys})) d(id) ON d.id = w.id"""
    for stage, (target_keys, fetched_keys) in _STAGES.items()
)

WORK_LISTS = " UNION ALL ".join(
    f"""SELECT '{crawl}' AS crawl, row_number() OVER (ORDER BY {order_by}) AS place, id
    FROM {source} WHERE id != ''"""
    for crawl, source, order_by in [
        ("albums", CLEANED_ARTIST_ROWS, "seq"),
        ("songs", CLEANED_ALBUM_ROWS, "len(markets) DESC, seq"),
        ("features", "(SELECT id, min(seq) AS seq FROM raw_songs GROUP BY id)", "seq"),
    ]
)
