"""DuckDB SQL equivalents of the cleaning jobs."""

from cratemill.plans.common_sql import (
    ALBUM_COLUMNS,
    ARTIST_COLUMNS,
    EDITION_KEY,
    FEATURE_COLUMNS,
    CLEANED_ALBUM_ROWS,
    CLEANED_ARTIST_ROWS,
    MERGED_SONGS,
    SONG_COLUMNS,
    best_editions_sql,
    deduplicate_sql,
)

CLEAN_ARTISTS = f"SELECT {ARTIST_COLUMNS} FROM {CLEANED_ARTIST_ROWS}"
CLEAN_ALBUMS = f"SELECT {ALBUM_COLUMNS} FROM {CLEANED_ALBUM_ROWS}"
CLEAN_SONGS = f"SELECT {SONG_COLUMNS} FROM {deduplicate_sql('raw_songs')}"
SONGS_WITH_FEATURES = f"SELECT {SONG_COLUMNS}, {FEATURE_COLUMNS} FROM {MERGED_SONGS}"

ALBUM_SONG_LISTS = f"""
SELECT album, list(id ORDER BY seq) AS songs
FROM {deduplicate_sql("raw_songs")} WHERE album IS NOT NULL GROUP BY album"""

ALBUM_SONG_PAGES = f"""
SELECT album, place // 50 * 50 AS page_offset, list(id ORDER BY seq) AS songs
FROM (SELECT *, row_number() OVER (PARTITION BY album ORDER BY seq) - 1 AS place
      FROM {deduplicate_sql("raw_songs")} WHERE album IS NOT NULL)
GROUP BY ALL"""

ALBUM_EDITIONS = f"""
SELECT id, first_value(id) OVER (PARTITION BY {EDITION_KEY} ORDER BY len(markets) DESC, seq) AS kept_id,
    len(markets)::INT AS market_count, count(*) OVER (PARTITION BY {EDITION_KEY}) AS editions
FROM {deduplicate_sql("raw_albums")} WHERE len(markets) > 0"""

ALBUMS_BY_MARKET_COUNT = f"""
SELECT id, name, len(markets)::INT AS market_count,
    row_number() OVER (ORDER BY len(markets) DESC, seq) AS place
FROM {CLEANED_ALBUM_ROWS}"""

_ALBUMS_OF_CLEANED_ARTISTS = f"""(
    WITH albums AS {deduplicate_sql("raw_albums")}
    FROM albums WHERE type IN ('album', 'single') AND id IN (
        SELECT id FROM (SELECT id, unnest(artists) AS artist FROM albums)
        WHERE artist IN (SELECT id FROM {CLEANED_ARTIST_ROWS})))"""

ALBUMS_IN_SCOPE = f"SELECT {ALBUM_COLUMNS} FROM {_ALBUMS_OF_CLEANED_ARTISTS}"

SONGS_IN_SCOPE = f"""
SELECT id, name, album, id IN (SELECT id FROM raw_features) AS has_features
FROM {deduplicate_sql("raw_songs")}
WHERE album IN (SELECT id FROM {best_editions_sql(_ALBUMS_OF_CLEANED_ARTISTS)})"""
