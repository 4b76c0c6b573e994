"""Models over the audio measures: PCA, k-means clustering and a genre classifier.

All three reduce to a few linear scores of the standardized measures, so they share one small
table schema and are applied with plain column expressions.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemill.operators.graph import IterationLimitError
from cratemill.operators.scaling import Scaling
from cratemill.schemas import MEASURES
from cratemill.sources.literals import create_small_dataframe
from cratemill.sources.scratch import materialize

_MODEL_SCHEMA = (
    "measures array<string>, counts array<bigint>, means array<double>, deviations array<double>,"
    " names array<string>, offsets array<double>, weights array<array<double>>"
)

# k-means converges once no centroid moves by more than this many standard deviations.
_CENTROID_TOLERANCE = 0.02
_CLUSTERING_ATTEMPTS = 6

# A fit that has not converged within this many iterations raises an error.
MAX_ITERATIONS = 2000


@dataclass(frozen=True)
class LinearModel:
    """Named scores, each an intercept plus a weighted sum of the standardized measures."""

    scaling: Scaling
    names: list[str]
    offsets: list[float]
    weights: list[list[float]]

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame."""
        scaling = (self.scaling.counts, self.scaling.means, self.scaling.deviations)
        row = (MEASURES, *scaling, self.names, self.offsets, self.weights)
        return create_small_dataframe(spark, _MODEL_SCHEMA, [row])

    @classmethod
    def from_table(cls, table: DataFrame) -> "LinearModel":
        """Load a model serialized by ``to_table``."""
        row = table.first()
        scaling = Scaling(tuple(row.counts), tuple(row.means), tuple(row.deviations))
        return cls(scaling, row.names, row.offsets, row.weights)

    def score(self, songs: DataFrame) -> DataFrame:
        """Standardize songs and add a ``scores`` array. Measures must be non-null."""
        coefficients_sql = ", ".join(
            "array(" + ", ".join(f"{coef!r}D" for coef in (intercept, *weights)) + ")"
            for intercept, weights in zip(self.offsets, self.weights)
        )
        # Inlining the sum for every score would generate a method too large for the JVM to compile.
        sum_sql = " + ".join(
            ["w[0]", *(f"w[{i}] * {m}" for i, m in enumerate(MEASURES, 1))]
        )
        scores_expr = f"transform(CAST(array({coefficients_sql}) AS array<array<double>>), w -> {sum_sql}) AS scores"
        return self.scaling.standardize(songs).selectExpr("*", scores_expr)

    def choose(self, songs: DataFrame) -> DataFrame:
        """Standardize songs and add ``choice``, the top score's index. Measures must be non-null."""
        # A non-nullable column stops a later join from adding a null filter that repeats the scoring.
        argmax_expr = (
            "int(coalesce(array_position(scores, array_max(scores)), 1)) - 1 AS choice"
        )
        return self.score(songs).selectExpr("*", argmax_expr).drop("scores")


def fit_pca(songs: DataFrame, num_components: int) -> tuple[LinearModel, list[float]]:
    """Return the top principal components and their explained variance ratios.

    Measures must be non-null.
    """
    scaling = Scaling.fit(songs)
    pairs = combinations_with_replacement(MEASURES, 2)
    covariance_exprs = [f"coalesce(avg({a} * {b}), 0D)" for a, b in pairs]
    upper_triangle = scaling.standardize(songs).selectExpr(*covariance_exprs).first()
    covariance = np.zeros((len(MEASURES), len(MEASURES)))
    covariance[np.triu_indices(len(MEASURES))] = upper_triangle
    eigenvalues, eigenvectors = np.linalg.eigh(covariance, UPLO="U")
    components = [
        pc * np.sign(pc[np.abs(pc).argmax()])
        for pc in eigenvectors.T[::-1][:num_components]
    ]
    variance_ratios = eigenvalues[::-1][:num_components] / (eigenvalues.sum() or 1.0)
    names = [f"pc{i + 1}" for i in range(len(components))]
    model = LinearModel(
        scaling, names, [0.0] * len(components), [pc.tolist() for pc in components]
    )
    return model, variance_ratios.tolist()


def project_onto_components(model: LinearModel, songs: DataFrame) -> DataFrame:
    """Project each ``song`` onto the principal components. Measures must be non-null."""
    component_exprs = (f"scores[{i}] AS {name}" for i, name in enumerate(model.names))
    return model.score(songs).selectExpr("song", *component_exprs)


def fit_kmeans(songs: DataFrame, num_clusters: int, seed: int = 0) -> LinearModel:
    """Fit k-means on songs with non-null measures. The model's weights are the centroids.

    The nearest centroid ``c`` to ``x`` maximizes the score ``dot(c, x) - dot(c, c) / 2``. If many
    identical songs leave a cluster empty, the fit is retried with more initialization steps.
    """
    scaling = Scaling.fit(songs)
    if not any(scaling.deviations):
        return _build_centroid_model(scaling, [np.zeros(len(MEASURES))])
    features = _with_features(scaling.standardize(songs))
    for attempt in range(_CLUSTERING_ATTEMPTS):
        kmeans = KMeans(k=num_clusters, maxIter=MAX_ITERATIONS, tol=_CENTROID_TOLERANCE)
        fitted = (
            kmeans.setSeed(seed + attempt)
            .setInitSteps(2 + attempt * num_clusters)
            .fit(features)
        )
        _require_convergence(fitted.summary.numIter, "k-means")
        sizes = fitted.summary.clusterSizes
        centroids = [
            centroid for centroid, size in zip(fitted.clusterCenters(), sizes) if size
        ]
        if (
            len(centroids) == num_clusters
            or len(centroids) == songs.select(*MEASURES).distinct().count()
        ):
            return _build_centroid_model(scaling, centroids)
    raise RuntimeError(
        f"k-means kept leaving some of the {num_clusters} clusters empty"
    )


def assign_clusters(model: LinearModel, songs: DataFrame) -> DataFrame:
    """Return each ``song`` with its ``cluster`` and its ``distance`` to that cluster's mean.

    Measures must be non-null.
    """
    assigned = model.choose(songs).withColumnRenamed("choice", "cluster")
    means = assigned.groupBy("cluster").agg(
        *(F.expr(f"avg({m}) AS mean_{m}") for m in MEASURES)
    )
    squared_distance = " + ".join(
        f"({m} - mean_{m}) * ({m} - mean_{m})" for m in MEASURES
    )
    # Safe to broadcast: there is one row per cluster, and the model bounds the cluster count.
    with_means = assigned.join(F.broadcast(means), "cluster")
    return with_means.selectExpr(
        "song", "cluster", f"sqrt({squared_distance}) AS distance"
    )


def add_genre_labels(
    songs: DataFrame, memberships: DataFrame, num_classes: int
) -> DataFrame:
    """Add a ``label`` column: each song's smallest genre among the ``num_classes`` largest.

    Preferring the smaller genre keeps broad genres from dominating the labels.
    """
    song_genres = materialize(memberships.join(songs, "song", "left_semi"))
    top_genres = (
        song_genres.groupBy("genre")
        .count()
        .orderBy(F.desc("count"), "genre")
        .limit(num_classes)
    )
    labels = (
        song_genres.join(F.broadcast(top_genres), "genre")
        .groupBy("song")
        .agg(F.expr("max_by(genre, (-count, genre)) AS label"))
    )
    return songs.join(labels, "song", "left")


def fit_classifier(songs: DataFrame) -> LinearModel:
    """Fit a multinomial logistic regression that predicts ``label`` from non-null measures.

    The labels must have low cardinality, as those from ``add_genre_labels`` do.
    """
    scaling = Scaling.fit(songs)
    labels = sorted(row.label for row in songs.select("label").distinct().collect())
    if len(labels) < 2:
        return LinearModel(
            scaling, labels, [0.0] * len(labels), [[0.0] * len(MEASURES)] * len(labels)
        )
    label_index = F.array_position(F.lit(labels), F.col("label")) - 1
    training_data = _with_features(scaling.standardize(songs)).withColumn(
        "label", label_index
    )
    regression = LogisticRegression(
        family="multinomial", maxIter=MAX_ITERATIONS, tol=1e-4
    )
    fitted = regression.fit(training_data)
    _require_convergence(fitted.summary.totalIterations, "the regression")
    weights = fitted.coefficientMatrix.toArray().tolist()
    return LinearModel(
        scaling, labels, fitted.interceptVector.toArray().tolist(), weights
    )


def predict_labels(model: LinearModel, songs: DataFrame) -> DataFrame:
    """Replace the measure columns, which must be non-null, with the ``predicted`` label."""
    labels = F.lit(model.names).cast("array<string>")
    predictions = model.choose(songs).withColumn(
        "predicted", F.get(labels, F.col("choice"))
    )
    return predictions.drop("choice", *MEASURES)


def _require_convergence(iterations: int, algorithm: str) -> None:
    if iterations >= MAX_ITERATIONS:
        raise IterationLimitError(
            f"{algorithm} had not converged after {iterations} iterations"
        )


def _with_features(standardized: DataFrame) -> DataFrame:
    return standardized.withColumn("features", array_to_vector(F.array(*MEASURES)))


def _build_centroid_model(scaling: Scaling, centroids: list[np.ndarray]) -> LinearModel:
    names = [str(i) for i in range(len(centroids))]
    intercepts = [float(-centroid @ centroid / 2) for centroid in centroids]
    return LinearModel(
        scaling, names, intercepts, [centroid.tolist() for centroid in centroids]
    )
