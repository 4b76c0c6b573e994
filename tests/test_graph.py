"""Test graph jobs against pure Python references on worst-case graph topologies."""

import random
from collections import Counter, defaultdict
from itertools import pairwise
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from cratemill.operators import graph, skew
from cratemill.operators.graph import IterationLimitError
from cratemill.plans import network
from cratemill.sources.literals import create_small_dataframe
from tests.support import (
    as_if_huge,
    assert_same_rows,
    read_rows,
    collect_tuples,
    write_tables,
)


def write_graph(data_dir, adjacency, genres=None):
    genres = genres or {}
    rows = [
        {
            "id": artist,
            "followers": 1000,
            "related_artists": related_ids,
            "genres": genres.get(artist),
        }
        for artist, related_ids in adjacency.items()
    ]
    return write_tables(data_dir, raw_artists=rows)


def make_chain_graph(length):
    nodes = [f"{n:04}" for n in range(length)]
    return {node: nodes[n + 1 : n + 2] for n, node in enumerate(nodes)}


def load_artists_and_neighbours(data_dir):
    rows = sorted(read_rows(data_dir, "raw_artists"), key=lambda row: -row["seq"])
    artists = {row["id"]: row for row in rows}
    neighbours = defaultdict(set)
    for artist, row in artists.items():
        for neighbour in set(row["related_artists"] or ()) & artists.keys() - {artist}:
            neighbours[artist].add(neighbour)
            neighbours[neighbour].add(artist)
    return artists, neighbours


def propagate_genres_reference(data_dir):
    artists, neighbours = load_artists_and_neighbours(data_dir)
    artist_genres = {
        artist: set(row["genres"] or ()) - {None} for artist, row in artists.items()
    }
    result = {artist: (None, None) for artist in artists if not artist_genres[artist]}
    for step in range(1, len(result) + 1):
        unlabelled = [artist for artist in result if not artist_genres[artist]]
        votes = {
            a: Counter(genre for b in neighbours[a] for genre in artist_genres[b])
            for a in unlabelled
        }
        for artist, vote_counts in votes.items():
            if vote_counts:
                genre = min(vote_counts, key=lambda name: (-vote_counts[name], name))
                artist_genres[artist], result[artist] = {genre}, (genre, step)
    return [(artist, *assignment) for artist, assignment in result.items()]


def test_hop_counts_are_correct_after_pruning_visited_nodes(spark, data_dir):
    adjacency = {
        node: [*successors, "0000", node]
        for node, successors in make_chain_graph(13).items()
    }
    write_graph(data_dir, {**adjacency, "apart": ["0003"]})
    expected = [(node, hops, True) for hops, node in enumerate(adjacency)]
    assert_same_rows(network.reachable_artists(spark, data_dir), expected)


def test_bfs_on_deep_sparse_graph_returns_exact_hops_in_few_iterations(spark, data_dir):
    rng = random.Random(0)
    adjacency = make_chain_graph(400)
    nodes = list(adjacency)
    for index, node in enumerate(nodes):
        offset = rng.choice([-1, -1, -1, -20, 0, 0, 2, 3])
        adjacency[node].append(nodes[min(max(index + offset, 0), len(nodes) - 1)])
    hops, queue = {nodes[0]: 0}, [nodes[0]]
    for node in queue:
        for neighbour in set(adjacency[node]) - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)

    reachable_df = network.reachable_artists(
        spark, write_graph(data_dir, adjacency), max_steps=35
    )
    assert max(hops.values()) > 250
    assert_same_rows(reachable_df.select("id", "hops"), hops.items())


def test_shortcut_edges_are_skipped_when_they_exceed_size_limit(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr("cratemill.operators.graph._PATHS_ALWAYS_AFFORDABLE", 0)
    spokes = {f"fan {n}": ["hub"] for n in range(30)}
    write_graph(data_dir, {**make_chain_graph(10), **spokes, "hub": list(spokes)})
    with pytest.raises(IterationLimitError):
        network.reachable_artists(spark, data_dir, max_steps=9)


def test_bfs_accepts_multiple_and_uncrawled_start_ids(spark, data_dir):
    write_graph(data_dir, {"a": ["b"], "b": ["c"], "c": ["d"]})
    assert_same_rows(
        network.reachable_artists(spark, data_dir, start=["b", "c", "c", "new"]),
        [("b", 0, True), ("c", 0, True), ("d", 1, False), ("new", 0, False)],
    )


def test_connected_components_converge_in_few_iterations_on_long_chain(spark, data_dir):
    write_graph(data_dir, {**make_chain_graph(500), "alone": ["alone", "unknown"]})
    assert_same_rows(
        network.artist_components(spark, data_dir, max_steps=20),
        [(node, "0000", 500) for node in make_chain_graph(500)]
        + [("alone", "alone", 1)],
    )


@pytest.mark.parametrize(
    "job",
    [
        network.reachable_artists,
        network.artist_components,
        network.spread_genres,
        network.artist_communities,
    ],
)
def test_raises_when_iteration_limit_is_exceeded(spark, data_dir, job):
    write_graph(data_dir, make_chain_graph(200), {"0000": ["rock"]})
    with pytest.raises(IterationLimitError):
        job(spark, data_dir, max_steps=1)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_genre_propagation_matches_python_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        network.spread_genres(spark, data_dir), propagate_genres_reference(data_dir)
    )


def test_genre_propagation_on_long_chain_returns_exact_rounds_in_few_iterations(
    spark, data_dir
):
    adjacency = make_chain_graph(400) | {"fork": ["0100", "0102"], "jazz fan": ["0002"]}
    write_graph(
        data_dir, adjacency, {"0001": ["rock"], "jazz fan": ["jazz"], "0399": ["folk"]}
    )
    assert_same_rows(
        network.spread_genres(spark, data_dir, max_steps=35),
        propagate_genres_reference(data_dir),
    )


def test_bfs_samples_each_edge_table_for_hot_keys_once(spark, data_dir):
    write_graph(data_dir, make_chain_graph(4))
    with as_if_huge(spark), patch.object(
        skew, "hot_key_shards", wraps=skew.hot_key_shards
    ) as spy:
        assert network.reachable_artists(spark, data_dir).count() == 4
    assert spy.call_count == 1


def test_label_propagation_runs_until_convergence(spark):
    nodes_by_priority_df = spark.range(26).orderBy(
        F.expr("pmod(xxhash64(id), 1000000)")
    )
    ordered_nodes = [node for (node,) in collect_tuples(nodes_by_priority_df)]
    edges_df = create_small_dataframe(
        spark, "src long, dst long", pairwise(ordered_nodes)
    )
    with patch.object(graph, "materialize_with", wraps=graph.materialize_with) as spy:
        labels = dict(
            collect_tuples(
                graph.propagate_labels(nodes_by_priority_df.toDF("node"), edges_df, 0)
            )
        )

    assert spy.call_count > 20
    padded = [None, *map(labels.get, ordered_nodes), None]
    assert all(
        label in (left, right)
        for left, label, right in zip(padded, padded[1:], padded[2:])
    )


def test_detects_planted_communities_despite_global_hub(spark, data_dir):
    rng = random.Random(0)
    communities = {
        f"genre {s}": [f"{s:02}-{n:02}" for n in range(20)] for s in range(30)
    }
    all_artists = [artist for members in communities.values() for artist in members]
    adjacency = {
        artist: [*rng.sample(members, 9), rng.choice(all_artists), "hub"]
        for members in communities.values()
        for artist in members
    }
    genres = {
        artist: [genre]
        for genre, members in communities.items()
        for artist in members[::2]
    }
    write_graph(data_dir, {**adjacency, "hub": [], "hermit": []}, genres)
    actual = {
        artist: rest
        for artist, *rest in collect_tuples(network.artist_communities(spark, data_dir))
    }

    assert actual["hermit"] == ["hermit", 1, []]
    top_genre_matches = [
        actual[artist][2][:1] == [genre]
        for genre in communities
        for artist in communities[genre]
    ]
    assert sum(top_genre_matches) >= 0.95 * len(all_artists)


def test_communities_in_sample_data_have_high_modularity(spark, sample_dir):
    artists, neighbours = load_artists_and_neighbours(sample_dir)
    rows = collect_tuples(network.artist_communities(spark, sample_dir))
    community_by_artist = {artist: label for artist, label, _, _ in rows}
    sizes = Counter(community_by_artist.values())
    assert community_by_artist.keys() == artists.keys()
    assert all(
        size == sizes[label] and label <= artist for artist, label, size, _ in rows
    )

    edge_labels = [
        (community_by_artist[a], community_by_artist[b])
        for a in neighbours
        for b in neighbours[a]
    ]
    internal_fraction = sum(src == dst for src, dst in edge_labels) / len(edge_labels)
    expected_fraction = sum(
        (count / len(edge_labels)) ** 2
        for count in Counter(src for src, _ in edge_labels).values()
    )
    assert internal_fraction - expected_fraction > 0.45
