"""DuckDB reference queries for the analysis jobs."""

from cratemill.plans.common_sql import (
    GENRE_SONGS,
    GENRE_MEMBERSHIPS,
    ARTIST_GENRE_NAMES,
    casefold_sql,
    unpivot_measures_sql,
)

SONG_DETAILS = f"""
WITH billing AS (
    SELECT song, list(name ORDER BY followers DESC, id) AS artist_names
    FROM (SELECT DISTINCT * FROM db_artists_songs) JOIN db_artists ON id = artist
    WHERE name IS NOT NULL GROUP BY song
), styles AS (SELECT song, list(genre ORDER BY genre) AS genres FROM {GENRE_MEMBERSHIPS} GROUP BY song)
SELECT s.id, s.name, a.name AS album_name, a.release_date,
    coalesce(artist_names, []) AS artist_names, coalesce(genres, []) AS genres
FROM db_songs s
LEFT JOIN db_albums a ON a.id = s.album
LEFT JOIN billing ON billing.song = s.id
LEFT JOIN styles ON styles.song = s.id"""

ARTIST_COLLABORATIONS = """
WITH credited AS (
    SELECT DISTINCT artist, song, album FROM db_artists_songs JOIN db_songs ON id = song
    WHERE artist IN (SELECT id FROM db_artists)
)
SELECT a.artist AS artist_a, b.artist AS artist_b, count(*) AS songs,
    count(DISTINCT a.album) AS albums
FROM credited a JOIN credited b ON a.song = b.song AND a.artist < b.artist GROUP BY ALL"""

REPEATED_RECORDINGS = f"""
WITH line_ups AS (
    SELECT song, list_sort(list(DISTINCT artist)) AS line_up FROM db_artists_songs GROUP BY song
)
SELECT song, min(song) OVER recording AS kept_song, count(*) OVER recording AS copies,
    count(DISTINCT album) OVER recording AS albums
FROM db_songs JOIN line_ups ON song = id
WHERE name IS NOT NULL AND duration_ms IS NOT NULL
WINDOW recording AS (PARTITION BY {casefold_sql("name")}, duration_ms, line_up)
QUALIFY copies > 1"""

GENRE_CATEGORY_SHARES = f"""
SELECT genre, feature, value, count(*) AS songs,
    count(*) / sum(count(*)) OVER (PARTITION BY genre, feature) AS share
FROM (SELECT genre, unnest(['key', 'mode', 'time_signature']) AS feature,
             unnest(["key", "mode", time_signature]) AS value FROM {GENRE_SONGS})
WHERE value IS NOT NULL GROUP BY genre, feature, value"""

GENRE_MEASURE_CORRELATION = f"""
WITH memberships AS {GENRE_MEMBERSHIPS}, flagged AS (
    SELECT g.genre, (m.song IS NOT NULL)::INT AS member, s.*
    FROM (SELECT DISTINCT genre FROM memberships) g
    JOIN db_songs s ON true
    LEFT JOIN memberships m ON m.genre = g.genre AND m.song = s.id
)
SELECT genre, measure, count(value) FILTER (member = 1) AS n,
    CASE WHEN min(value) < max(value) AND n BETWEEN 1 AND count(value) - 1
         THEN corr(value, member) END AS r
FROM {unpivot_measures_sql("flagged", "genre, member")} GROUP BY genre, measure"""

GENRE_OUTLIER_SONGS = f"""
WITH measured AS {unpivot_measures_sql(GENRE_SONGS, "genre, id AS song")}, quartiles AS (
    SELECT genre, measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM measured GROUP BY ALL
)
SELECT genre, song, measure, value, q1, q3 FROM measured JOIN quartiles USING (genre, measure)
WHERE q1 - value > 3 * (q3 - q1) + 1e-9 OR value - q3 > 3 * (q3 - q1) + 1e-9"""

SIMILAR_GENRES = f"""
WITH complete AS (
    FROM {unpivot_measures_sql("db_songs", "id AS song")} QUALIFY count(value) OVER (PARTITION BY song) = 10
), standardized AS (
    SELECT song, measure,
        coalesce((value - avg(value) OVER m) / nullif(stddev_pop(value) OVER m, 0), 0) AS z
    FROM complete WINDOW m AS (PARTITION BY measure)
), centres AS (
    SELECT genre, measure, avg(z) AS z
    FROM standardized JOIN {GENRE_MEMBERSHIPS} USING (song) GROUP BY ALL
), distances AS (
    SELECT a.genre, b.genre AS neighbour, round(sqrt(sum((a.z - b.z) ** 2)), 6) AS distance
    FROM centres a JOIN centres b ON a.measure = b.measure AND a.genre <> b.genre GROUP BY ALL
)
SELECT genre, (row_number() OVER (PARTITION BY genre ORDER BY distance, neighbour))::INT AS place,
    neighbour, distance
FROM distances QUALIFY place <= 5"""

GENRE_COOCCURRENCE = f"""
WITH tags AS (SELECT *, count(*) OVER (PARTITION BY genre) AS size FROM {ARTIST_GENRE_NAMES})
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS artists,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM tags a JOIN tags b ON a.artist = b.artist AND a.genre < b.genre
GROUP BY a.genre, b.genre, a.size, b.size"""

TOP_ARTISTS_PER_GENRE = f"""
SELECT genre, (row_number() OVER (PARTITION BY genre ORDER BY followers DESC, a.id))::INT AS place,
    t.artist, name, followers,
    (SELECT count(DISTINCT song) FROM db_artists_songs c JOIN db_songs s ON s.id = c.song
     WHERE c.artist = a.id) AS songs
FROM {ARTIST_GENRE_NAMES} t JOIN db_artists a ON a.id = t.artist QUALIFY place <= 10"""

ARTIST_DISCOGRAPHY = """
WITH releases AS (
    SELECT DISTINCT artist, a.* FROM db_artists_albums JOIN db_albums a ON id = album
), credited AS (
    SELECT DISTINCT c.artist, song,
        EXISTS (FROM db_artists_albums o WHERE o.artist = c.artist AND o.album = s.album) AS own
    FROM db_artists_songs c JOIN db_songs s ON s.id = song
)
SELECT a.id, a.name, count(r.id) AS releases,
    count(*) FILTER (type = 'album') AS albums, count(*) FILTER (type = 'single') AS singles,
    min(release_date) AS first_release, max(release_date) AS last_release,
    (SELECT count(*) FROM credited c WHERE c.artist = a.id AND own) AS own_songs,
    (SELECT count(*) FROM credited c WHERE c.artist = a.id AND NOT own) AS guest_songs
FROM db_artists a LEFT JOIN releases r ON r.artist = a.id GROUP BY a.id, a.name"""

LINK_AFFINITY = f"""
WITH links AS (
    SELECT DISTINCT least(source, target) AS one, greatest(source, target) AS other
    FROM db_artists_artists
    WHERE source != target AND source IN (SELECT id FROM db_artists)
        AND target IN (SELECT id FROM db_artists)
), around AS (FROM links UNION ALL SELECT other, one FROM links), measured AS (
    FROM {unpivot_measures_sql("db_songs", "id")} QUALIFY count(value) OVER (PARTITION BY id) = 10
), standardized AS (
    SELECT id AS song, measure, if(min(value) OVER w < max(value) OVER w,
        (value - avg(value) OVER w) / stddev_pop(value) OVER w, 0) AS z
    FROM measured WINDOW w AS (PARTITION BY measure)
), centres AS (
    SELECT artist, measure, avg(z) AS z
    FROM (SELECT DISTINCT * FROM db_artists_songs) JOIN standardized USING (song) GROUP BY ALL
)
SELECT l.one AS source, l.other AS target,
    (SELECT count(*) FROM around a JOIN around b USING (other)
     WHERE a.one = l.one AND b.one = l.other) AS shared_neighbours,
    (SELECT count(DISTINCT genre) FROM db_artists_genres a JOIN db_artists_genres b USING (genre)
     WHERE a.artist = l.one AND b.artist = l.other) AS shared_genres,
    round(sqrt(sum((a.z - b.z) ** 2)), 6) AS distance
FROM links l
LEFT JOIN centres a ON a.artist = l.one
LEFT JOIN centres b ON b.artist = l.other AND b.measure = a.measure
GROUP BY l.one, l.other"""
