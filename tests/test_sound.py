"""Test approximations and models against exact results computed with NumPy or DuckDB."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cratemill.operators import neighbours
from cratemill.operators.graph import IterationLimitError
from cratemill.operators.vector_blocks import (
    compute_curve_boundaries,
    assign_curve_positions,
)
from cratemill.plans import analysis, analysis_sql, sound
from cratemill.plans.common_sql import (
    GENRE_SONG_CREDITS,
    GENRE_MEMBERSHIPS,
    unpivot_measures_sql,
)
from cratemill.schemas import MEASURES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_duckdb_query,
    read_rows,
    collect_tuples,
    write_tables,
)


def load_standardized_vectors(data_dir):
    """Return the IDs and standardized feature vectors of songs with no null measures."""
    rows = [
        r
        for r in read_rows(data_dir, "db_songs")
        if all(r[m] is not None for m in MEASURES)
    ]
    values = np.array([[row[m] for m in MEASURES] for row in rows], float)
    stddev = np.where(np.ptp(values, axis=0) > 0, values.std(axis=0), np.inf)
    return [row["id"] for row in rows], (values - values.mean(axis=0)) / stddev


def make_song_rows(vectors):
    return [
        {"id": f"{n:05}", "album": f"{n % 16:x}", **dict(zip(MEASURES, [1, *vector]))}
        for n, vector in enumerate(np.asarray(vectors, float).tolist())
    ]


def pairwise_distances(points, other_points):
    return np.linalg.norm(points[:, None] - other_points[None], axis=2)


def validate_and_compute_recall(neighbours_df, data_dir):
    """Assert that the rows are well-formed and return recall against exact nearest neighbours."""
    ids, vectors = load_standardized_vectors(data_dir)
    index_by_song = {song: n for n, song in enumerate(ids)}
    k = min(5, len(ids) - 1)
    rows = sorted(collect_tuples(neighbours_df))
    assert [row[:2] for row in rows] == [
        (s, p + 1) for s in sorted(ids) for p in range(k)
    ]
    hits = 0
    for start in range(0, len(rows), k):
        (song, *_), _, neighbour_ids, reported_distances = zip(*rows[start : start + k])
        exact_distances = np.linalg.norm(vectors - vectors[index_by_song[song]], axis=1)
        assert len({song, *neighbour_ids}) == k + 1
        assert list(reported_distances) == sorted(reported_distances)
        assert np.allclose(
            reported_distances,
            exact_distances[
                [index_by_song[neighbour_id] for neighbour_id in neighbour_ids]
            ],
            atol=1e-9,
        )
        hits += sum(
            distance <= np.partition(exact_distances, k)[k] + 1e-9
            for distance in reported_distances
        )
    return hits / len(rows)


def test_correlations_match_numpy_for_large_values_missing_not_at_random(
    spark, data_dir
):
    rng = np.random.default_rng(0)
    values = 1e8 + rng.normal(size=(600, 9)) + rng.normal(size=(600, 1))
    rows = make_song_rows(values)
    for row, noisy_values in zip(rows, values + rng.normal(size=values.shape)):
        row.update(
            {m: None for m, value in zip(MEASURES[1:], noisy_values) if value > 1e8 + 1}
        )
    correlations = sound.measure_correlations(
        spark, write_tables(data_dir, db_songs=rows)
    ).collect()

    assert len(correlations) == 45
    for a, b, n, r in correlations:
        complete_pairs = np.array(
            [(row[a], row[b]) for row in rows if None not in (row[a], row[b])]
        )
        assert n == len(complete_pairs)
        if MEASURES[0] in (a, b):
            assert r is None
        else:
            assert r == pytest.approx(np.corrcoef(complete_pairs.T)[0, 1], abs=1e-7)


def test_similar_songs_recall_on_sample_data(spark, sample_dir):
    assert (
        validate_and_compute_recall(sound.similar_songs(spark, sample_dir), sample_dir)
        >= 0.9
    )


def test_curve_partitions_are_balanced_and_ordered_for_identical_vectors():
    points = pa.table({"id": range(4000), "vector": [[0.0, 0.0]] * 4000})
    boundaries = compute_curve_boundaries(
        points.take(np.arange(0, 4000, 20)), range(3), 8
    )
    positions = pa.Table.from_batches(
        assign_curve_positions(points.to_batches(), range(3), boundaries)
    )
    partition_ids = positions.sort_by("place")["part"].to_pylist()
    assert partition_ids == sorted(partition_ids)
    assert Counter(partition_ids) == pytest.approx(
        dict.fromkeys(range(8), 1500), abs=20
    )


def test_curves_are_added_when_initial_recall_is_low(spark, data_dir, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_POINTS", 100)
    write_tables(
        data_dir,
        db_songs=make_song_rows(np.random.default_rng(0).normal(size=(4000, 9))),
    )
    assert (
        validate_and_compute_recall(sound.similar_songs(spark, data_dir), data_dir)
        >= 0.9
    )


@pytest.mark.parametrize(("blocks", "more_curves"), [(256, False), (2, True)])
def test_long_curve_segments_shuffle_each_song_only_three_times(
    spark, data_dir, monkeypatch, blocks, more_curves
):
    original_search = neighbours._search_curves
    searched_curves = []

    def spy_search(points, total, count, curve_ids):
        searched_curves.extend(curve_ids)
        return original_search(points, total, count, curve_ids)

    monkeypatch.setattr(neighbours, "BLOCK_POINTS", 100)
    monkeypatch.setattr(neighbours, "_BLOCKS_PER_STRETCH", blocks, raising=False)
    monkeypatch.setattr(neighbours, "_search_curves", spy_search)
    write_tables(
        data_dir,
        db_songs=make_song_rows(np.random.default_rng(0).normal(size=(2000, 9))),
    )
    assert (
        validate_and_compute_recall(sound.similar_songs(spark, data_dir), data_dir)
        >= 0.9
    )
    assert (len(searched_curves) > 3) == more_curves


def test_similar_songs_recall_with_duplicates_and_extreme_outlier(spark, data_dir):
    vectors = np.random.default_rng(0).normal(size=(4500, 9))
    vectors[:1500], vectors[-1] = vectors[0], 1e9
    write_tables(data_dir, db_songs=make_song_rows(vectors))
    assert (
        validate_and_compute_recall(sound.similar_songs(spark, data_dir), data_dir)
        >= 0.9
    )


def test_similar_songs_returns_all_pairs_when_fewer_than_k_songs(spark, data_dir):
    write_tables(
        data_dir,
        db_songs=[*make_song_rows(np.eye(9)[:3]), {"id": "silent", "album": "a"}],
    )
    assert (
        validate_and_compute_recall(sound.similar_songs(spark, data_dir), data_dir) == 1
    )


def test_similar_genres_are_exact_across_blocks(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_POINTS", 7)
    assert_matches_sql(
        analysis.similar_genres(spark, sample_dir),
        analysis_sql.SIMILAR_GENRES,
        sample_dir,
    )


def test_sound_map_matches_numpy_svd(spark, sample_dir, out_dir):
    ids, vectors = load_standardized_vectors(sample_dir)
    _, singular_values, components = np.linalg.svd(vectors, full_matrices=False)
    components = np.array(
        [component * np.sign(max(component, key=abs)) for component in components[:3]]
    )
    projections = {
        song: rest
        for song, *rest in collect_tuples(
            sound.song_sound_map(spark, sample_dir, out_dir)
        )
    }

    assert np.allclose(
        [projections[song] for song in ids], vectors @ components.T, atol=1e-9
    )
    explained_variance_ratios = [
        row["share"] for row in read_rows(out_dir, "variance_shares")
    ]
    assert explained_variance_ratios == pytest.approx(
        singular_values[:3] ** 2 / (singular_values**2).sum()
    )


def test_clusters_converge_with_cost_comparable_to_reference_kmeans(spark, sample_dir):
    ids, vectors = load_standardized_vectors(sample_dir)
    assignments = {
        song: rest
        for song, *rest in collect_tuples(sound.song_clusters(spark, sample_dir))
    }
    clusters, reported_distances = map(
        np.array, zip(*(assignments[song] for song in ids))
    )

    def compute_centroid_distances(labels):
        return pairwise_distances(
            vectors,
            np.array([vectors[labels == c].mean(axis=0) for c in np.unique(labels)]),
        )

    def compute_kmeans_cost(seed):
        labels = None
        distances = pairwise_distances(
            vectors, np.random.default_rng(seed).permutation(vectors)[:12]
        )
        while not np.array_equal(labels, labels := distances.argmin(axis=1)):
            distances = compute_centroid_distances(labels)
        return (distances.min(axis=1) ** 2).sum()

    assert set(clusters) == set(range(12))
    assert np.allclose(
        reported_distances,
        compute_centroid_distances(clusters)[np.arange(len(ids)), clusters],
    )
    assert (
        compute_centroid_distances(clusters).argmin(axis=1) == clusters
    ).mean() >= 0.95
    assert (reported_distances**2).sum() <= 1.25 * np.median(
        [compute_kmeans_cost(seed) for seed in range(10)]
    )


@pytest.mark.parametrize("distinct", [1, 5, 12])
def test_each_distinct_vector_gets_its_own_cluster_up_to_k(spark, data_dir, distinct):
    rare_vectors = [[3.0**n] * 9 for n in range(1, distinct)]
    write_tables(data_dir, db_songs=make_song_rows([[0.0] * 9] * 300 + rare_vectors))
    assert {
        row[1] for row in collect_tuples(sound.song_clusters(spark, data_dir))
    } == set(range(distinct))


def test_classifier_accuracy_is_comparable_to_reference_logistic_regression(
    spark, sample_dir, out_dir
):
    ids, vectors = load_standardized_vectors(sample_dir)
    results = {
        song: rest
        for song, *rest in collect_tuples(
            sound.genre_classifier(spark, sample_dir, out_dir)
        )
    }
    labels, held_out, predicted = map(np.array, zip(*(results[song] for song in ids)))

    memberships = {
        pair
        for pair in collect_tuples(run_duckdb_query(GENRE_MEMBERSHIPS, sample_dir))
        if pair[0] in results
    }
    genre_counts = Counter(genre for _, genre in memberships)
    classes = sorted(genre_counts, key=lambda genre: (-genre_counts[genre], genre))[:10]
    album_by_song = {
        row["id"]: row["album"] for row in read_rows(sample_dir, "db_songs")
    }
    assert list(held_out) == [album_by_song[song][-1] in "0123" for song in ids]
    assert list(labels) == [
        next((genre for genre in classes[::-1] if (song, genre) in memberships), None)
        for song in ids
    ]

    targets = labels[:, None] == np.array(classes)
    train_mask = targets.any(axis=1) & ~held_out
    test_mask = targets.any(axis=1) & held_out
    features = np.column_stack([vectors, np.ones(len(ids))])
    weights = np.zeros((features.shape[1], len(classes)))
    for _ in range(3000):
        exp_logits = np.exp(features[train_mask] @ weights)
        errors = exp_logits / exp_logits.sum(axis=1)[:, None] - targets[train_mask]
        weights -= features[train_mask].T @ errors / train_mask.sum()
    baseline_accuracy = (
        np.array(classes)[(features @ weights).argmax(axis=1)] == labels
    )[test_mask].mean()

    accuracy = (predicted == labels)[test_mask].mean()
    assert accuracy >= baseline_accuracy - 0.05
    assert set(predicted) <= set(labels[train_mask])
    assert read_rows(out_dir, "held_out_accuracy") == [
        {"songs": test_mask.sum(), "accuracy": pytest.approx(accuracy)}
    ]


@pytest.mark.parametrize(("tagged", "expected"), [("00000", None), ("00009", "rock")])
def test_only_labels_seen_in_training_are_predicted(spark, data_dir, tagged, expected):
    write_tables(
        data_dir,
        db_songs=make_song_rows(np.arange(90).reshape(10, 9)),
        db_artists_songs=[{"artist": "a", "song": tagged}],
        db_artists_genres=[{"artist": "a", "genre": "g"}],
        db_genres=[{"id": "g", "name": "rock"}],
    )
    assert [
        row[-1] for row in collect_tuples(sound.genre_classifier(spark, data_dir))
    ] == [expected] * 10


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (sound.song_sound_map, "pc2"),
        (sound.song_clusters, "cluster"),
        (sound.genre_classifier, "predicted"),
    ],
)
def test_saved_model_reproduces_training_output(
    spark, tiny_dir, data_dir, out_dir, job, column
):
    training_output = dict(
        collect_tuples(job(spark, tiny_dir, out_dir).select("song", column))
    )
    songs = [
        row
        for row in read_rows(tiny_dir, "db_songs")[:20]
        if row["id"] in training_output
    ]
    write_tables(
        data_dir,
        db_songs=songs,
        db_artists_songs=[],
        db_artists_genres=[],
        db_genres=[],
    )
    scored_df = job(spark, data_dir, model_dir=out_dir).select("song", column)
    assert_same_rows(
        scored_df, [(row["id"], training_output[row["id"]]) for row in songs]
    )


@pytest.fixture(scope="module")
def heavy_dir(tmp_path_factory):
    """Write one large genre whose three artists differ in feature means and duplicate tag counts."""
    artists = np.repeat([0, 1, 2], [30_000, 3_000, 7])
    songs = make_song_rows(
        np.random.default_rng(0).exponential(size=(len(artists), 9)) + artists[:, None]
    )
    return write_tables(
        tmp_path_factory.mktemp("heavy"),
        db_songs=[{**song, "album": song["id"][:-1]} for song in songs],
        db_artists=[{"id": artist, "followers": 1000} for artist in "012"],
        db_artists_songs=[
            {"artist": str(a), "song": s["id"]} for a, s in zip(artists, songs)
        ],
        db_artists_genres=[
            {"artist": a, "genre": "g"} for a in "0" + "1" * 5 + "2" * 3000
        ],
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "heavy_dir"])
def test_approx_quartiles_are_within_one_percent_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_values = defaultdict(list)
    values_query = f"FROM {unpivot_measures_sql(GENRE_SONG_CREDITS, 'genre')} WHERE value IS NOT NULL ORDER BY value"
    for genre, measure, value in collect_tuples(
        run_duckdb_query(values_query, data_dir)
    ):
        exact_values[genre, measure].append(value)
    rows = collect_tuples(analysis.genre_quantiles_approx(spark, data_dir))

    assert sorted(row[:2] for row in rows) == sorted(exact_values)
    for genre, measure, n, minimum, *quartiles, maximum in rows:
        values = exact_values[genre, measure]
        assert (n, minimum, maximum) == (len(values), values[0], values[-1])
        assert quartiles == sorted(quartiles)
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            min_rank = math.floor((quantile - 0.01) * n)
            max_rank = math.ceil((quantile + 0.01) * n) + 1
            assert (
                values[max(min_rank, 1) - 1] <= estimate <= values[min(max_rank, n) - 1]
            )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "heavy_dir"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    count_exprs = (
        "count(*), count(DISTINCT id), count(DISTINCT album), count(DISTINCT artist)"
    )
    exact_rows = sorted(
        collect_tuples(
            run_duckdb_query(
                f"SELECT genre, {count_exprs} FROM {GENRE_SONG_CREDITS} GROUP BY ALL",
                data_dir,
            )
        )
    )
    approx_rows = sorted(collect_tuples(analysis.genre_reach_approx(spark, data_dir)))

    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    for (_, _, *approx_counts), (_, _, *exact_counts) in zip(approx_rows, exact_rows):
        assert min(approx_counts) >= 1
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


@pytest.mark.parametrize("job", [sound.song_clusters, sound.genre_classifier])
def test_raises_when_model_does_not_converge(spark, sample_dir, monkeypatch, job):
    monkeypatch.setattr("cratemill.operators.sound.MAX_ITERATIONS", 2)
    with pytest.raises(IterationLimitError):
        job(spark, sample_dir)
