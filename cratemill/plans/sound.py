"""Jobs that compare songs by their audio features and fit models to those features.

Except for the correlations, all jobs use only songs where all ten measures are non-null. Each model
is saved as a table in ``out_dir``. Pass that directory as ``model_dir`` to apply the model to new
songs without refitting.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemill.operators import correlation, sound
from cratemill.operators.neighbours import approximate_neighbours
from cratemill.operators.profiles import select_song_columns, song_genres
from cratemill.operators.scaling import Scaling, drop_incomplete_songs
from cratemill.operators.sound import LinearModel
from cratemill.schemas import MEASURES
from cratemill.sources.literals import create_small_dataframe
from cratemill.sources.scratch import materialize
from cratemill.sources.sizes import repartition_small_input
from cratemill.sources.tables import read_table, read_tables, table_path
from cratemill.sources.workspace import Workspace

log = logging.getLogger(__name__)

# Hold out 25% of albums. Splitting by album avoids leakage, as songs on an album sound alike.
HOLDOUT_CONDITION = "right(album, 1) IN ('0', '1', '2', '3')"


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the ten measures across all songs."""
    return correlation.compute_measure_correlations(
        read_table(spark, data_dir, "db_songs")
    )


def similar_songs(
    spark: SparkSession, data_dir: str, *, count: int = 5, recall: float = 0.95
) -> DataFrame:
    """Find each song's approximate nearest neighbours in feature space at the target ``recall``."""
    songs = _read_complete_songs(spark, data_dir)
    standardized = Scaling.fit(songs).standardize(songs)
    vectors = standardized.select(
        F.col("song").alias("id"), F.array(*MEASURES).alias("vector")
    )
    return approximate_neighbours(vectors, count, recall).withColumnRenamed(
        "id", "song"
    )


def song_sound_map(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    axes: int = 3,
    model_dir: str | None = None,
) -> DataFrame:
    """Project songs onto principal components. Writes ``sound_axes`` and ``variance_shares``."""
    songs = _read_complete_songs(spark, data_dir)
    if model_dir:
        return sound.project_onto_components(
            _load_model(spark, model_dir, "sound_axes"), songs
        )
    model, variance_ratios = sound.fit_pca(songs, axes)
    variance_df = create_small_dataframe(
        spark, "axis string, share double", zip(model.names, variance_ratios)
    )
    Workspace(spark, data_dir, out_dir).write_all(
        {"sound_axes": model.to_table(spark), "variance_shares": variance_df}
    )
    return sound.project_onto_components(model, songs)


def song_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    clusters: int = 12,
    seed: int = 0,
    model_dir: str | None = None,
) -> DataFrame:
    """Cluster songs by audio features with k-means, ignoring genre. Writes ``cluster_centres``."""
    songs = _read_complete_songs(spark, data_dir)
    if model_dir:
        return sound.assign_clusters(
            _load_model(spark, model_dir, "cluster_centres"), songs
        )
    model = sound.fit_kmeans(songs, clusters, seed)
    Workspace(spark, data_dir, out_dir).write("cluster_centres", model.to_table(spark))
    return sound.assign_clusters(model, songs)


def genre_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    classes: int = 10,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a classifier for the most common genres and predict one for every song.

    Unlabelled songs are scored too. Writes ``genre_model``, and ``held_out_accuracy`` evaluated on
    the albums excluded from training.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    tables = read_tables(
        spark, data_dir, "db_artists_songs", "db_artists_genres", "db_genres"
    )
    songs = _read_complete_songs(spark, data_dir, f"{HOLDOUT_CONDITION} AS held_out")
    labelled = drop_incomplete_songs(
        materialize(sound.add_genre_labels(songs, song_genres(*tables), classes))
    )
    if model_dir:
        model = _load_model(spark, model_dir, "genre_model")
    else:
        model = sound.fit_classifier(
            labelled.filter("label IS NOT NULL AND NOT held_out")
        )

    predictions = sound.predict_labels(model, labelled)
    accuracy = predictions.filter("label IS NOT NULL AND held_out").selectExpr(
        "count(*) AS songs", "avg(double(predicted <=> label)) AS accuracy"
    )
    workspace.write("genre_model", model.to_table(spark))
    report = workspace.write("held_out_accuracy", accuracy)
    log.info("on %s held-out songs the accuracy is %s", *report.first())
    return predictions.select("song", "label", "held_out", "predicted")


def _read_complete_songs(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    return drop_incomplete_songs(
        select_song_columns(read_table(spark, data_dir, "db_songs"), *extra, *MEASURES)
    )


def _load_model(spark: SparkSession, model_dir: str, name: str) -> LinearModel:
    return LinearModel.from_table(spark.read.parquet(table_path(model_dir, name)))
