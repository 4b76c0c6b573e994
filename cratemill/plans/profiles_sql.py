"""DuckDB reference queries for the profile jobs."""

from cratemill.plans.common_sql import (
    GENRE_SONGS,
    GENRE_SONG_CREDITS,
    GENRE_MEMBERSHIPS,
    profile_sql,
)

_CREDITED_SONGS = """(SELECT s.* REPLACE (a.id AS id)
    FROM db_artists_songs c
    JOIN db_artists a ON a.id = c.artist
    JOIN db_songs s ON s.id = c.song)"""

_RELEASED_SONGS = """(SELECT year(a.release_date)::INT AS release_year, a.type, s.*
    FROM db_songs s JOIN db_albums a ON a.id = s.album
    WHERE a.release_date IS NOT NULL AND a.type IS NOT NULL)"""

ALBUM_PROFILE = profile_sql("db_songs", "album", "stddev_pop")
ARTIST_PROFILE = profile_sql(_CREDITED_SONGS, "id", "stddev_samp")
GENRE_PROFILE = profile_sql(GENRE_SONG_CREDITS, "genre", "stddev_samp", counted=True)
GENRE_PROFILE_BY_SONG = profile_sql(GENRE_SONGS, "genre", "stddev_samp", counted=True)
RELEASE_YEAR_PROFILE = profile_sql(
    _RELEASED_SONGS, "release_year, type", "stddev_samp", counted=True
)
SONG_GENRES = f"SELECT song, genre FROM {GENRE_MEMBERSHIPS}"
