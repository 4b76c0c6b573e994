"""Genre analyses other than profiles. See ``profiles`` for how paths and memberships are defined."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratemill.operators.dedup import top_n_per_key
from cratemill.operators.neighbours import exact_neighbours
from cratemill.operators.pairs import count_shared_groups
from cratemill.operators.profiles import (
    join_artist_songs,
    build_genre_memberships,
    join_genre_songs,
    resolve_tag_names,
    select_song_columns,
    compute_tag_weights,
)
from cratemill.operators.scaling import Scaling, drop_incomplete_songs
from cratemill.operators.skew import skew_join
from cratemill.operators.statistics import compute_profile
from cratemill.schemas import CATEGORICAL_FEATURES, MEASURES
from cratemill.sources.scratch import materialize

# Tolerance so that floating-point error cannot flag a value exactly on the IQR fence as an outlier.
_FENCE_MARGIN = 1e-9

# A KLL quantile sketch of this size has a rank error below 0.0015 with 99% confidence, so an error
# of 0.01 is practically impossible. It is exact for fewer values than this.
_SKETCH_SIZE = 2000

# HyperLogLog sketches use 2^14 buckets, for a standard error under 1%.
_SKETCH_BUCKET_BITS = 14


def compute_category_shares(
    songs: DataFrame, credits: DataFrame, tags: DataFrame, genres: DataFrame
) -> DataFrame:
    """Compute the distribution of each genre's songs over musical keys, modes and time signatures."""
    memberships = build_genre_memberships(
        select_song_columns(songs, *CATEGORICAL_FEATURES), credits, tags, genres
    )
    unpivoted = memberships.unpivot(
        "genre", list(CATEGORICAL_FEATURES), "feature", "value"
    ).dropna()
    counts = unpivoted.groupBy("genre", "feature", "value").agg(
        F.count("*").alias("songs")
    )
    non_null_total = F.sum("songs").over(Window.partitionBy("genre", "feature"))
    return counts.withColumn("share", F.col("songs") / non_null_total)


def compute_membership_correlation(
    songs: DataFrame, credits: DataFrame, tags: DataFrame, genres: DataFrame
) -> DataFrame:
    """Compute Pearson's ``r`` between each measure and membership in each genre, over all songs.

    For ``n`` members among ``N`` songs, ``r`` is the members' mean standardized value times
    ``sqrt(n / (N - n))``. This avoids a cross join of songs and genres.
    """
    scaling = Scaling.fit(songs)
    standardized = scaling.standardize(select_song_columns(songs, *MEASURES))
    stats_sql = ", ".join(
        f"struct('{m}' AS measure, count({m}) AS n, avg({m}) AS lead,"
        f" {total}L AS total, {stddev > 0} AS varies)"
        for m, total, stddev in zip(MEASURES, scaling.counts, scaling.deviations)
    )
    per_genre = build_genre_memberships(standardized, credits, tags, genres).groupBy(
        "genre"
    )
    genre_stats = per_genre.agg(F.expr(f"array({stats_sql}) AS rows")).select(
        "genre", F.inline("rows")
    )
    return genre_stats.selectExpr(
        "genre",
        "measure",
        "n",
        "if(varies AND n < total, lead * sqrt(n / (total - n)), NULL) AS r",
    )


def find_outlier_songs(
    songs: DataFrame,
    credits: DataFrame,
    tags: DataFrame,
    genres: DataFrame,
    iqr_multiplier: float = 3.0,
) -> DataFrame:
    """Find values more than ``iqr_multiplier`` interquartile ranges outside their genre's quartiles."""
    memberships = materialize(
        build_genre_memberships(
            select_song_columns(songs, *MEASURES), credits, tags, genres
        )
    )
    profile = materialize(compute_profile(memberships, ["genre"], percentiles=(25, 75)))
    quartiles = profile.select(
        "genre", *(f"{m}_{p}" for m in MEASURES for p in (25, 75))
    )
    stack_args = ", ".join(f"'{m}', double({m}), {m}_25, {m}_75" for m in MEASURES)
    unpivoted = skew_join(memberships, quartiles, "genre").selectExpr(
        "genre",
        "song",
        f"stack({len(MEASURES)}, {stack_args}) AS (measure, value, q1, q3)",
    )
    threshold_sql = f"{float(iqr_multiplier)!r}D * (q3 - q1) + {_FENCE_MARGIN!r}D"
    return unpivoted.filter(f"greatest(q1 - value, value - q3) > {threshold_sql}")


def find_similar_genres(
    songs: DataFrame, credits: DataFrame, tags: DataFrame, genres: DataFrame, k: int = 5
) -> DataFrame:
    """Find each genre's ``k`` nearest neighbours by the centroid of its songs' standardized measures."""
    complete_songs = drop_incomplete_songs(select_song_columns(songs, *MEASURES))
    memberships = build_genre_memberships(
        Scaling.fit(complete_songs).standardize(complete_songs), credits, tags, genres
    )
    centroid_expr = F.expr(
        f"array({', '.join(f'avg({m})' for m in MEASURES)}) AS vector"
    )
    centroids = materialize(
        memberships.groupBy(F.col("genre").alias("id")).agg(centroid_expr)
    )
    return exact_neighbours(centroids, centroids, k, decimals=6).withColumnRenamed(
        "id", "genre"
    )


def compute_cooccurrence(tags: DataFrame, genres: DataFrame) -> DataFrame:
    """Compute the shared artist count and Jaccard index for each pair of co-occurring genres."""
    artist_genres = materialize(resolve_tag_names(tags, genres))
    pairs = (
        count_shared_groups(artist_genres, "artist", "genre")
        .groupBy(F.col("low").alias("genre_a"), F.col("high").alias("genre_b"))
        .agg(F.sum("groups").alias("artists"))
    )
    genre_sizes = artist_genres.groupBy("genre").count()
    for side in "ab":
        pairs = pairs.join(
            genre_sizes.toDF(f"genre_{side}", f"size_{side}"), f"genre_{side}"
        )
    jaccard_sql = "artists / (size_a + size_b - artists) AS jaccard"
    return pairs.selectExpr("genre_a", "genre_b", "artists", jaccard_sql)


def rank_top_artists(
    artists: DataFrame,
    tags: DataFrame,
    genres: DataFrame,
    credits: DataFrame,
    songs: DataFrame,
    n: int = 10,
) -> DataFrame:
    """Rank each genre's top ``n`` artists by followers, counting songs for those artists only."""
    genre_artists = resolve_tag_names(tags, genres).join(
        artists.withColumnRenamed("id", "artist"), "artist"
    )
    top_artists = materialize(
        top_n_per_key(
            genre_artists, ["genre"], [F.desc("followers"), "artist"], n, "place"
        )
    )
    top_credits = skew_join(
        credits, top_artists.select("artist"), "artist", "left_semi"
    ).distinct()
    matched_credits = top_credits.join(select_song_columns(songs), "song", "left_semi")
    with_song_counts = top_artists.join(
        matched_credits.groupBy("artist").count(), "artist", "left"
    )
    return with_song_counts.selectExpr(
        "genre", "place", "artist", "name", "followers", "coalesce(count, 0) AS songs"
    )


def approximate_quartiles(
    songs: DataFrame, artists: DataFrame, credits: DataFrame, tags: DataFrame
) -> DataFrame:
    """Estimate each measure's quartiles over each genre's paths in one pass, within 0.01 rank error.

    KLL sketches do not support weights, so one is built per weight. Merging a sketch with itself doubles
    its counts, so the weight is applied by double-and-add, in one step per binary digit.
    """
    stats_sql = ", ".join(
        f"struct('{m}' AS measure, count({m}) * weight AS n,"
        f" double(min({m})) AS minimum, double(max({m})) AS maximum,"
        f" kll_sketch_agg_double(double({m}), {_SKETCH_SIZE}) AS sketch)"
        for m in MEASURES
    )
    by_weight = join_genre_songs(songs, artists, credits, tags).groupBy(
        "genre", "weight"
    )
    sketches = by_weight.agg(F.expr(f"array({stats_sql}) AS rows")).selectExpr(
        "genre", "weight", "inline(rows)"
    )
    doubled_sql = "kll_sketch_merge_double(sum, sum)"
    weighted_sql = f"""aggregate(regexp_extract_all(substr(bin(weight), 2), '.', 0), sketch,
        (sum, digit) -> if(digit = '0', {doubled_sql}, kll_sketch_merge_double({doubled_sql}, sketch)))"""
    merged_sql = f"kll_merge_agg_double({weighted_sql}, {_SKETCH_SIZE})"
    estimates = (
        sketches.filter("n > 0")
        .groupBy("genre", "measure")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("min(minimum) AS minimum"),
            F.expr(
                f"kll_sketch_get_quantile_double({merged_sql}, array(0.25D, 0.5D, 0.75D)) AS q"
            ),
            F.expr("max(maximum) AS maximum"),
        )
    )
    return estimates.selectExpr(
        "genre",
        "measure",
        "n",
        "minimum",
        "q[0] AS q25",
        "q[1] AS q50",
        "q[2] AS q75",
        "maximum",
    )


def approximate_reach(
    songs: DataFrame, artists: DataFrame, credits: DataFrame, tags: DataFrame
) -> DataFrame:
    """Count each genre's paths and artists, and estimate its distinct songs and albums.

    HyperLogLog sketches of songs and albums are built once per artist and merged per genre, so the
    individual paths are never materialized.
    """
    artist_songs = join_artist_songs(
        artists, credits, select_song_columns(songs, "album")
    )
    artist_sketches = artist_songs.groupBy("artist").agg(
        F.count("*").alias("credits"),
        F.hll_sketch_agg(F.xxhash64("song"), _SKETCH_BUCKET_BITS).alias("songs"),
        F.hll_sketch_agg(F.xxhash64("album"), _SKETCH_BUCKET_BITS).alias("albums"),
    )
    return (
        artist_sketches.join(compute_tag_weights(artists, tags), "artist")
        .groupBy("genre")
        .agg(
            F.expr("sum(credits * weight) AS n"),
            F.expr("hll_sketch_estimate(hll_union_agg(songs)) AS songs"),
            F.expr("hll_sketch_estimate(hll_union_agg(albums)) AS albums"),
            F.count("*").alias("artists"),
        )
    )
