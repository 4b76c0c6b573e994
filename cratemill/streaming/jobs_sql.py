"""DuckDB reference queries for the streaming jobs' output after all input is processed."""

from cratemill.plans import ingest_sql
from cratemill.plans.common_sql import (
    EDITION_KEY,
    FEATURE_COLUMNS,
    GENRE_SONG_CREDITS,
    SONG_COLUMNS,
    USABLE_RESPONSES,
    deduplicate_sql,
    unpivot_measures_sql,
)

APPENDED_ROWS = f"""
SELECT seq, position, 'albums' AS kind, id, NULL AS album FROM ({ingest_sql.INGESTED_ALBUMS})
UNION ALL SELECT seq, position, 'songs', id, album FROM ({ingest_sql.INGESTED_SONGS})
UNION ALL SELECT seq, position, 'features', id, NULL FROM ({ingest_sql.INGESTED_FEATURES})"""

FIRST_SEEN_SONGS = f"SELECT seq, {SONG_COLUMNS} FROM {deduplicate_sql('raw_songs')}"

ALBUMS_AFTER_ONE_DAY_GAP = """
FROM raw_albums QUALIFY coalesce(
    fetched_at > lag(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at, seq)
                 + INTERVAL 24 HOURS,
    true)"""

PAIRS_WITHIN_A_DAY = f"""
SELECT s.seq AS song_seq, f.seq AS features_seq, id, album, duration_ms, {FEATURE_COLUMNS}
FROM raw_songs s JOIN raw_features f USING (id)
WHERE abs(epoch_us(s.fetched_at) - epoch_us(f.fetched_at)) <= 86400000000"""

BEST_EDITIONS = f"""
SELECT id, name, artists, total_tracks, len(markets)::INT AS market_count,
    count(*) OVER (PARTITION BY {EDITION_KEY}) AS editions
FROM {deduplicate_sql("raw_albums")} WHERE len(markets) > 0
QUALIFY row_number() OVER (PARTITION BY {EDITION_KEY} ORDER BY len(markets) DESC, seq) = 1"""

ARTIST_FRONTIER = f"""
SELECT id, discovered_seq, expanded_seq, coalesce(expansions, 0) AS expansions
FROM (SELECT id, min(seq) AS discovered_seq
      FROM {ingest_sql.ARTIST_MENTIONS} WHERE id IS NOT NULL GROUP BY id)
FULL JOIN (SELECT request_id AS id, min(seq) AS expanded_seq, count(*) AS expansions
           FROM {USABLE_RESPONSES} WHERE endpoint = 'related_artists'
           GROUP BY request_id) USING (id)"""

HOURLY_OUTCOMES = """
SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, endpoint,
    count(*) FILTER (status = 200) AS answered, count(*) FILTER (status = 429) AS rate_limited,
    count(*) FILTER (status NOT IN (200, 429)) AS failed
FROM responses GROUP BY ALL"""

GENRE_MOMENTS = f"""
SELECT genre, measure, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS minimum, max(value) AS maximum
FROM {unpivot_measures_sql(GENRE_SONG_CREDITS, "genre")} GROUP BY ALL"""

MERGED_LANDED_SONGS = f"""
SELECT {SONG_COLUMNS}, {FEATURE_COLUMNS}
FROM {deduplicate_sql(f"({ingest_sql.INGESTED_SONGS})", "seq, position")}
JOIN {deduplicate_sql(f"({ingest_sql.INGESTED_FEATURES})", "seq, position")} USING (id)"""
