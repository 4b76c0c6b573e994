"""DuckDB SQL equivalents of the audit jobs."""

from cratemill.operators.audits import FEATURE_RANGES
from cratemill.plans.audits import FOREIGN_KEYS
from cratemill.plans.common_sql import (
    IS_USABLE,
    CLEANED_ALBUM_ROWS,
    CLEANED_ARTIST_ROWS,
    MERGED_SONGS,
    deduplicate_sql,
    id_to_uuid_sql,
)
from cratemill.plans.exchange_sql import CSV_RECORDS
from cratemill.schemas import RECORD_SCHEMAS

RESPONSE_OUTCOMES = f"""
SELECT endpoint, status,
    CASE WHEN status <> 200 THEN 'failed' WHEN {IS_USABLE} THEN 'usable' ELSE 'unreadable' END
        AS outcome,
    count(*) AS responses, count(DISTINCT (request_id, page_offset)) AS requests,
    min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM responses GROUP BY ALL"""

_HEADERS = ", ".join(
    f"('{kind}', {schema.names})" for kind, schema in RECORD_SCHEMAS.items()
)

FILE_STRUCTURE = f"""
SELECT file_id, kind,
    count(*) FILTER (cells = names) AS headers,
    count(*) FILTER (len(cells) <> len(names)) AS wrong_width,
    count(*) FILTER (len(cells) = len(names) AND cells[1] = '') AS empty_id,
    count(*) FILTER (len(cells) = len(names) AND cells[1] <> '' AND cells <> names) AS data_records
FROM crawl_files
LEFT JOIN (VALUES {_HEADERS}) h(kind, names) USING (kind)
LEFT JOIN {CSV_RECORDS} USING (file_id, kind)
GROUP BY ALL"""

INVALID_KEYS = f"""
WITH ids AS (
    SELECT 'artists' AS kind, id FROM raw_artists
    UNION SELECT 'albums', id FROM raw_albums
    UNION SELECT 'songs', id FROM raw_songs
)
SELECT kind, id, if(uuid IS NULL, 'malformed', 'collision') AS problem, uuid
FROM (SELECT *, {id_to_uuid_sql("id")} AS uuid FROM ids)
QUALIFY uuid IS NULL OR count(*) OVER (PARTITION BY kind, uuid) > 1"""

CONFLICTING_DUPLICATES = " UNION ALL ".join(
    f"""SELECT '{kind}' AS kind, id, sum(copies)::BIGINT AS copies, count(*) AS versions,
        min(seq) AS first_seq, list(seq ORDER BY seq)[2] AS changed_seq
    FROM (SELECT * EXCLUDE (seq, fetched_at), count(*) AS copies, min(seq) AS seq
          FROM raw_{kind} GROUP BY ALL)
    GROUP BY id HAVING count(*) > 1"""
    for kind in RECORD_SCHEMAS
)

_STEPS = [
    *((kind, "raw", f"raw_{kind}") for kind in ("artists", "albums", "songs")),
    *(
        (kind, "deduplicated", deduplicate_sql(f"raw_{kind}"))
        for kind in ("artists", "albums", "songs")
    ),
    ("artists", "popular", CLEANED_ARTIST_ROWS),
    ("albums", "available", f"{deduplicate_sql('raw_albums')} WHERE len(markets) > 0"),
    ("albums", "one_edition", CLEANED_ALBUM_ROWS),
    ("songs", "with_features", MERGED_SONGS),
]
_STEP_COUNTS = " UNION ALL ".join(
    f"SELECT {step_index} AS turn, '{kind}' AS kind, '{step}' AS step, count(*) AS row_count FROM {source}"
    for step_index, (kind, step, source) in enumerate(_STEPS)
)

CLEANING_FUNNEL = f"""
SELECT kind, step, row_count,
    coalesce(lag(row_count) OVER (PARTITION BY kind ORDER BY turn) - row_count, 0) AS dropped
FROM ({_STEP_COUNTS})"""

UNMATCHED_MERGE_ROWS = """
SELECT id, 'features' AS missing, count(*) AS copies, first(album ORDER BY seq) AS album
FROM raw_songs ANTI JOIN raw_features USING (id) GROUP BY id
UNION ALL
SELECT id, 'song', count(*), NULL FROM raw_features ANTI JOIN raw_songs USING (id) GROUP BY id"""

FEATURE_RANGE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{feature}' AS feature, count(value) AS present, count(*) - count(value) AS missing,
        count(*) FILTER (value = 0) AS zeros, count(*) FILTER (value < {low}) AS too_low,
        count(*) FILTER (value > {high}) AS too_high, min(value) AS minimum, max(value) AS maximum
    FROM (SELECT "{feature}"::DOUBLE AS value FROM {deduplicate_sql("raw_features")})"""
    for feature, (low, high) in FEATURE_RANGES.items()
)

INCOMPLETE_ALBUMS = f"""
SELECT *, CASE WHEN songs = 0 THEN 'no_songs' WHEN songs < total_tracks THEN 'too_few'
               ELSE 'too_many' END AS problem
FROM (SELECT a.id AS album, a.total_tracks, count(s.id) AS songs
      FROM {CLEANED_ALBUM_ROWS} a LEFT JOIN {deduplicate_sql("raw_songs")} s ON s.album = a.id
      GROUP BY a.id, a.total_tracks)
WHERE songs <> total_tracks"""

CATALOG_INTEGRITY = " UNION ALL ".join(
    f"""SELECT '{table}.{column}' AS relation, count(r.{column}) AS row_count,
        count(*) FILTER (t.id IS NULL) AS dangling_rows,
        count(DISTINCT r.{column}) FILTER (t.id IS NULL) AS missing_keys,
        count(*) FILTER (r.{column} IS NULL) AS unused_keys
    FROM {table} r FULL JOIN {parent_table} t ON t.id = r.{column}"""
    for table, column, parent_table in FOREIGN_KEYS
)

DANGLING_LINKS = """
SELECT relation, id AS missing_id, count(*) AS dangling_rows FROM (
    FROM (SELECT 'db_artists_albums.artist' AS relation, artist AS id FROM db_artists_albums
          UNION ALL SELECT 'db_artists_artists.source', source FROM db_artists_artists
          UNION ALL SELECT 'db_artists_artists.target', target FROM db_artists_artists)
    ANTI JOIN db_artists USING (id)
    UNION ALL
    SELECT 'db_artists_albums.album', album FROM db_artists_albums ANTI JOIN db_albums ON id = album
) GROUP BY ALL"""
