"""Audio feature profiles of albums, artists and genres, and the joins used to build them.

Songs are linked to a genre through their artists, in one of two ways:

* A *path* is one credit of a known artist joined with one of that artist's tags. A song by two
  artists of a genre has two paths to it, and duplicate rows are counted.
* A *membership* is a distinct pair of a song and a named genre, through any credited artist.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratemill.functions.keys import pack_keys, unpack_keys
from cratemill.operators.skew import skew_join
from cratemill.operators.statistics import compute_profile
from cratemill.schemas import MEASURES
from cratemill.sources.scratch import materialize
from cratemill.sources.sizes import repartition_small_input, fits_broadcast


def select_song_columns(songs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from songs, with ``id`` aliased to ``song``, the credits' join key."""
    return songs.selectExpr("id AS song", *columns)


def filter_known_artists(rows: DataFrame, artists: DataFrame) -> DataFrame:
    """Keep the credits or tags whose artist exists in the artists table."""
    return skew_join(rows, artists.selectExpr("id AS artist"), "artist", "left_semi")


def join_artist_songs(
    artists: DataFrame, credits: DataFrame, songs: DataFrame
) -> DataFrame:
    """Join the credits of known artists to ``songs``, which must be keyed by ``song``."""
    return skew_join(
        filter_known_artists(credits, artists), songs, "song", keys_like=credits
    )


def compute_tag_weights(artists: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the distinct tags of known artists, with their occurrence count as ``weight``."""
    tag_counts = tags.groupBy("artist", "genre").agg(F.count("*").alias("weight"))
    return filter_known_artists(tag_counts, artists)


def join_credits_to_tags(credits: DataFrame, tags: DataFrame) -> DataFrame:
    """Join each credit to every tag of its artist. This is the only join that fans out rows."""
    # Only a broadcast join needs this; a shuffle join already repartitions the credits.
    partitioned_credits = (
        repartition_small_input(credits, "artist", "song")
        if fits_broadcast(tags)
        else credits
    )
    return skew_join(partitioned_credits, tags, "artist", keys_like=credits)


def build_genre_paths(
    artists: DataFrame, credits: DataFrame, tags: DataFrame
) -> DataFrame:
    """Return the paths from ``song`` to ``genre``, where each row represents ``weight`` paths.

    Pre-aggregating duplicate tags keeps them from multiplying a prolific artist's credits.
    """
    return join_credits_to_tags(credits, compute_tag_weights(artists, tags)).select(
        "song", "genre", "weight"
    )


def join_genre_songs(
    songs: DataFrame, artists: DataFrame, credits: DataFrame, tags: DataFrame
) -> DataFrame:
    """Join the weighted paths to each ``genre`` with the measures of their songs."""
    paths = build_genre_paths(artists, credits, tags)
    return skew_join(
        paths, select_song_columns(songs, *MEASURES), "song", keys_like=credits
    ).drop("song")


def resolve_tag_names(tags: DataFrame, genres: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``artist`` and ``genre`` name, dropping unknown genres."""
    named_tags = skew_join(
        tags.distinct(), genres.selectExpr("id AS genre", "name"), "genre"
    )
    return named_tags.selectExpr("artist", "name AS genre")


def song_genres(credits: DataFrame, tags: DataFrame, genres: DataFrame) -> DataFrame:
    """Return the memberships as distinct pairs of ``song`` and ``genre`` name."""
    named_tags = pack_keys(resolve_tag_names(tags, genres), "artist")
    tagged_credits = join_credits_to_tags(
        pack_keys(credits, "artist", "song"), named_tags
    )
    return unpack_keys(tagged_credits.select("song", "genre").distinct(), "song")


def build_genre_memberships(
    songs: DataFrame, credits: DataFrame, tags: DataFrame, genres: DataFrame
) -> DataFrame:
    """Return one row per genre membership of ``songs``, which must be keyed by ``song``.

    A song has at most one row per genre, so this join has no hot key.
    """
    return song_genres(credits, tags, genres).join(songs, "song")


def album_profile(songs: DataFrame) -> DataFrame:
    """Profile each album, using the population standard deviation as its songs are not a sample."""
    packed_profile = compute_profile(
        pack_keys(songs, "album"), ["album"], population=True
    )
    return unpack_keys(packed_profile, "album").drop("n")


def artist_profile(
    artists: DataFrame, credits: DataFrame, songs: DataFrame
) -> DataFrame:
    """Profile each known artist over their credited songs."""
    artist_songs = join_artist_songs(
        pack_keys(artists, "id"),
        pack_keys(credits, "artist", "song"),
        select_song_columns(pack_keys(songs, "id"), *MEASURES),
    )
    packed_profile = compute_profile(
        materialize(artist_songs.selectExpr("artist AS id", *MEASURES)), ["id"]
    )
    return unpack_keys(packed_profile, "id").drop("n")


def genre_profile(
    songs: DataFrame, artists: DataFrame, credits: DataFrame, tags: DataFrame
) -> DataFrame:
    """Profile each genre over its paths; ``n`` is the path count."""
    paths = join_genre_songs(
        pack_keys(songs, "id"),
        pack_keys(artists, "id"),
        pack_keys(credits, "artist", "song"),
        pack_keys(tags, "artist", "genre"),
    )
    return unpack_keys(
        compute_profile(materialize(paths), ["genre"], weight="weight"), "genre"
    )


def profile_genres_by_song(
    songs: DataFrame, credits: DataFrame, tags: DataFrame, genres: DataFrame
) -> DataFrame:
    """Profile each genre over its distinct songs; ``n`` is the song count."""
    memberships = build_genre_memberships(
        select_song_columns(songs, *MEASURES), credits, tags, genres
    )
    return compute_profile(materialize(memberships.drop("song")), ["genre"])


def profile_release_years(songs: DataFrame, albums: DataFrame) -> DataFrame:
    """Profile songs by release year and album type, excluding rows where either is null."""
    keys = ["release_year", "type"]
    album_years = albums.selectExpr(
        "id AS album", "year(release_date) AS release_year", "type"
    ).dropna()
    songs_with_year = skew_join(songs.select("album", *MEASURES), album_years, "album")
    return compute_profile(materialize(songs_with_year.drop("album")), keys)
