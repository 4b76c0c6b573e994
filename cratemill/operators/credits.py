"""Analyses of artist credits on songs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratemill.functions.keys import null_safe_hash_key
from cratemill.functions.text import fold_case
from cratemill.operators.pairs import count_shared_groups
from cratemill.operators.profiles import (
    join_artist_songs,
    resolve_tag_names,
    select_song_columns,
)
from cratemill.operators.skew import skew_join
from cratemill.sources.scratch import materialize


def build_song_details(
    songs: DataFrame,
    albums: DataFrame,
    artists: DataFrame,
    credits: DataFrame,
    tags: DataFrame,
    genres: DataFrame,
) -> DataFrame:
    """Denormalize each song with its album, its artists (most followed first) and its sorted genres.

    Names and genres are pre-aggregated per artist, so credits are joined once with no fan-out.
    """
    artist_genres = (
        resolve_tag_names(tags, genres)
        .groupBy("artist")
        .agg(F.expr("collect_list(genre) AS genres"))
    )
    artist_names = artists.selectExpr(
        "id AS artist", "struct(~followers AS rank, id, name) AS billing"
    )
    artist_details = artist_names.filter("billing.name IS NOT NULL").join(
        artist_genres, "artist", "full"
    )
    song_attributes = (
        skew_join(credits, artist_details, "artist")
        .groupBy(F.col("song").alias("id"))
        .agg(
            F.expr("sort_array(collect_set(billing)).name AS artist_names"),
            F.expr(
                "sort_array(array_distinct(flatten(collect_set(genres)))) AS genres"
            ),
        )
    )
    album_details = albums.selectExpr(
        "id AS album", "name AS album_name", "release_date"
    )
    songs_with_album = skew_join(
        songs.select("id", "name", "album"), album_details, "album", "left"
    )
    return songs_with_album.join(song_attributes, "id", "left").selectExpr(
        "id",
        "name",
        "album_name",
        "release_date",
        "coalesce(artist_names, array()) AS artist_names",
        "coalesce(genres, array()) AS genres",
    )


def build_discography(
    artists: DataFrame,
    albums: DataFrame,
    songs: DataFrame,
    album_credits: DataFrame,
    song_credits: DataFrame,
) -> DataFrame:
    """Compute each artist's release counts, release date range, and own-album and guest song counts."""
    artist_albums = materialize(album_credits.distinct())
    album_details = albums.selectExpr("id AS album", "type", "release_date")
    release_stats = (
        skew_join(artist_albums, album_details, "album")
        .groupBy(F.col("artist").alias("id"))
        .agg(
            F.count("*").alias("releases"),
            F.expr("count_if(type = 'album') AS albums"),
            F.expr("count_if(type = 'single') AS singles"),
            F.min("release_date").alias("first_release"),
            F.max("release_date").alias("last_release"),
        )
    )
    credits_with_album = skew_join(
        song_credits.distinct(),
        select_song_columns(songs, "album"),
        "song",
        keys_like=song_credits,
    )
    # Both sides have one row per artist and album, so this join has no hot key.
    song_counts = (
        credits_with_album.groupBy("artist", "album")
        .count()
        .join(artist_albums.withColumn("own", F.lit(True)), ["artist", "album"], "left")
        .groupBy(F.col("artist").alias("id"))
        .agg(
            F.expr("sum(if(own, count, 0)) AS own_songs"),
            F.expr("sum(if(own, 0, count)) AS guest_songs"),
        )
    )
    artist_releases = artists.select("id", "name").join(release_stats, "id", "left")
    return artist_releases.join(song_counts, "id", "left").fillna(0)


def find_collaborations(
    artists: DataFrame, credits: DataFrame, songs: DataFrame
) -> DataFrame:
    """Find pairs of known artists credited on the same song, with their song and album counts."""
    artist_songs = materialize(
        join_artist_songs(
            artists, credits, select_song_columns(songs, "album")
        ).distinct()
    )
    pairs = count_shared_groups(artist_songs, "song", "artist", ["album"])
    return pairs.groupBy(
        F.col("low").alias("artist_a"), F.col("high").alias("artist_b")
    ).agg(F.sum("groups").alias("songs"), F.count_distinct("album").alias("albums"))


def find_duplicate_recordings(songs: DataFrame, credits: DataFrame) -> DataFrame:
    """Find songs that match another song on case-folded name, duration and set of artists.

    Artist sets are compared by size and an order-independent 128-bit fingerprint. Unlike a
    collected list, the fingerprint has a fixed size however many credits a song has.
    """
    hash_exprs = [f"bit_xor(xxhash64({salt}, artist)) AS half{salt}" for salt in (1, 2)]
    artist_fingerprints = (
        credits.distinct()
        .groupBy("song")
        .agg(F.expr(f"struct(count(*) AS size, {', '.join(hash_exprs)}) AS line_up"))
    )
    recording_key = null_safe_hash_key(
        fold_case(F.col("name")).alias("name"), "duration_ms", "line_up"
    )
    complete_songs = select_song_columns(songs, "album", "name", "duration_ms").dropna()
    keyed_songs = materialize(
        complete_songs.join(artist_fingerprints, "song").select(
            "song", "album", recording_key.alias("recording")
        )
    )
    recording_stats = keyed_songs.groupBy("recording").agg(
        F.min("song").alias("kept_song"),
        F.count("*").alias("copies"),
        F.count_distinct("album").alias("albums"),
    )
    duplicates = skew_join(
        keyed_songs.drop("album"), recording_stats.filter("copies > 1"), "recording"
    )
    return duplicates.drop("recording")
