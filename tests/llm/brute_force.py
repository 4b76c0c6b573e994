"""Brute-force reference implementations used to verify the operators."""

import re
from collections import Counter, defaultdict

from xxhash import xxh64_intdigest


def lower(text):
    return (text or "").encode().lower().decode()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def windows(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def find_benchmark_hits(texts, items, window_size):
    """Yield the matched word positions and sorted matching benchmark item IDs for each text."""
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        if words := normalized_words(text):
            for window in windows(words, min(window_size, len(words))):
                item_ids_by_window[window].add("" if item_id is None else str(item_id))
    lengths = set(map(len, item_ids_by_window))
    for words in map(normalized_words, texts):
        hit_positions, matched_ids = set(), set()
        for length in lengths:
            for start, window in enumerate(windows(words, length)):
                if window in item_ids_by_window:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_window[window]
        yield hit_positions, sorted(matched_ids)


def remove_repeated_windows(texts, window_size):
    """Yield each text's words, excluding those covered by a repeated window."""
    documents = list(map(words_of, texts))
    counts = Counter(
        window for words in documents for window in windows(words, window_size)
    )
    for words in documents:
        starts = [
            start
            for start, window in enumerate(windows(words, window_size))
            if counts[window] > 1
        ]
        covered = {start + offset for start in starts for offset in range(window_size)}
        yield [word for position, word in enumerate(words) if position not in covered]


def simhash(text, shingle_size=3):
    """Return the unsigned 64-bit SimHash fingerprint of ``text``."""
    words = words_of(lower(text))
    shingles = windows(words, min(shingle_size, len(words))) if words else []
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_close_pairs(values, max_distance):
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def compute_capped_targets(sizes, weights, total, max_epochs):
    """Allocate ``total`` by weight, capping one source at a time at ``max_epochs`` times its size."""
    capped_targets = {}
    uncapped_weights = dict(weights)
    while True:
        scale = (total - sum(capped_targets.values())) / (
            sum(uncapped_weights.values()) or 1
        )
        over_cap = [
            name
            for name in uncapped_weights
            if uncapped_weights[name] * scale > max_epochs * sizes[name]
        ]
        if not over_cap:
            return capped_targets | {
                name: weight * scale for name, weight in uncapped_weights.items()
            }
        capped_targets[over_cap[0]] = max_epochs * sizes[over_cap[0]]
        del uncapped_weights[over_cap[0]]
