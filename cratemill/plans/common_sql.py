"""DuckDB SQL fragments shared by the queries of several jobs."""

from cratemill.schemas import FEATURES_SCHEMA, MEASURES, RECORD_SCHEMAS

FEATURE_COLUMNS = ", ".join(f'"{name}"' for name in FEATURES_SCHEMA.names)
ARTIST_COLUMNS = ", ".join(RECORD_SCHEMAS["artists"].names)
ALBUM_COLUMNS = ", ".join(RECORD_SCHEMAS["albums"].names)
SONG_COLUMNS = ", ".join(RECORD_SCHEMAS["songs"].names)
SONG_VALUE_COLUMNS = (
    f"duration_ms, explicit, disc_number, track_number, {FEATURE_COLUMNS}"
)


def deduplicate_sql(table: str, order_by: str = "seq") -> str:
    """Build a subquery that keeps the first row per id."""
    return f"(FROM {table} QUALIFY row_number() OVER (PARTITION BY id ORDER BY {order_by}) = 1)"


def casefold_sql(expr: str) -> str:
    """Build an expression for a case-insensitive match key.

    DuckDB maps characters one to one, so common multi-character folds are applied explicitly.
    """
    for char in "ßẞİﬁﬂ":
        expr = f"replace({expr}, '{char}', '{char.casefold()}')"
    return f"replace(lower({expr}), 'ς', 'σ')"


def best_editions_sql(albums: str, tiebreaker: str = "seq") -> str:
    """Build a subquery that keeps each album's edition with the most markets.

    ``albums`` must already be deduplicated by id.
    """
    return f"""(FROM {albums} WHERE len(markets) > 0
        QUALIFY row_number() OVER (
            PARTITION BY {EDITION_KEY} ORDER BY len(markets) DESC, {tiebreaker}) = 1)"""


def is_source_id_sql(expr: str) -> str:
    """Build a predicate that checks whether ``expr`` is a well-formed source id."""
    return f"regexp_full_match({expr}, '[A-Za-z0-9_-]{{22}}')"


def id_to_uuid_sql(expr: str) -> str:
    """Build an expression that converts a source id to a UUID.

    The id is padded with two characters so it decodes to whole bytes, then truncated to 16 bytes.
    """
    hex_digits = f"left(hex(from_base64(translate({expr}, '-_', '+/') || 'AA')), 32)"
    return f"CASE WHEN {is_source_id_sql(expr)} THEN {hex_digits}::UUID::VARCHAR END"


def name_to_uuid_sql(expr: str) -> str:
    """Build an expression that hashes a genre name to a UUID."""
    return f"md5({expr})::UUID::VARCHAR"


def unpivot_measures_sql(source: str, id_columns: str) -> str:
    """Build a subquery that unpivots the measures into ``measure`` and ``value``, keeping nulls."""
    values = ", ".join(f"{measure}::DOUBLE" for measure in MEASURES)
    return f"""(SELECT {id_columns}, unnest({list(MEASURES)}) AS measure, unnest([{values}]) AS value
        FROM {source})"""


def profile_sql(
    source: str, group_keys: str, stddev_func: str, counted: bool = False
) -> str:
    """Build a query for summary statistics, with one row per group and measure."""
    count_expr = "count(*) AS n," if counted else ""
    quartiles = ", ".join(
        f"quantile_cont(value, {p / 100}) AS p{p}" for p in range(0, 101, 25)
    )
    return f"""SELECT {group_keys}, measure, {count_expr} avg(value) AS avg, {stddev_func}(value) AS std,
        {quartiles} FROM {unpivot_measures_sql(source, group_keys)} GROUP BY {group_keys}, measure"""


EDITION_KEY = f"{casefold_sql('name')}, artists, total_tracks"
CLEANED_ARTIST_ROWS = f"(FROM {deduplicate_sql('raw_artists')} WHERE followers >= 1000)"
CLEANED_ALBUM_ROWS = best_editions_sql(deduplicate_sql("raw_albums"))
MERGED_SONGS = f"""(SELECT s.*, {FEATURE_COLUMNS}
    FROM {deduplicate_sql("raw_songs")} s JOIN {deduplicate_sql("raw_features")} f USING (id))"""

ARTISTS_WITH_UUIDS = f"""(SELECT * REPLACE ({id_to_uuid_sql("id")} AS id)
    FROM {CLEANED_ARTIST_ROWS} k WHERE {is_source_id_sql("k.id")})"""
ALBUMS_WITH_UUIDS = f"""(SELECT * REPLACE ({id_to_uuid_sql("id")} AS id)
    FROM {CLEANED_ALBUM_ROWS} k WHERE {is_source_id_sql("k.id")})"""
SONGS_WITH_UUIDS = f"""(SELECT * REPLACE ({id_to_uuid_sql("id")} AS id, {id_to_uuid_sql("album")} AS album)
    FROM {MERGED_SONGS} m WHERE {is_source_id_sql("m.id")} AND {is_source_id_sql("m.album")})"""

IS_USABLE = "(status = 200 AND if(json_valid(body), json_type(body) = 'OBJECT', false))"
USABLE_RESPONSES = f"""(FROM (SELECT *, if({IS_USABLE}, body::JSON, NULL) AS doc FROM responses)
    WHERE doc IS NOT NULL)"""

GENRE_SONG_CREDITS = """(SELECT t.genre, c.artist, s.*
    FROM db_artists_songs c
    JOIN db_songs s ON s.id = c.song
    JOIN db_artists a ON a.id = c.artist
    JOIN db_artists_genres t ON t.artist = c.artist)"""
ARTIST_GENRE_NAMES = """(SELECT DISTINCT t.artist, g.name AS genre
    FROM db_artists_genres t JOIN db_genres g ON g.id = t.genre)"""
GENRE_MEMBERSHIPS = f"""(SELECT DISTINCT song, genre
    FROM db_artists_songs JOIN {ARTIST_GENRE_NAMES} USING (artist))"""
GENRE_SONGS = (
    f"(SELECT m.genre, s.* FROM {GENRE_MEMBERSHIPS} m JOIN db_songs s ON s.id = m.song)"
)
