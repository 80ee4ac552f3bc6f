"""Brute-force reference implementations of the operators that can't be expressed in SQL."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping

import numpy as np


def normalize_name(name: str) -> str:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), name)
    return " ".join(word for word in lowered.split(" ") if word)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def connected_components(
    nodes: Iterable, edges: Iterable[tuple]
) -> dict[object, frozenset]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def greedy_match(
    sorted_candidates: Iterable, left_key: Callable, right_key: Callable
) -> list:
    matches = []
    for pair in sorted_candidates:
        if all(
            left_key(pair) != left_key(other) and right_key(pair) != right_key(other)
            for other in matches
        ):
            matches.append(pair)
    return matches


def cosine_similarities(
    vectors: Iterable[tuple[str, str, float]],
) -> dict[str, dict[str, float]]:
    """Return all positive pairwise cosine similarities, excluding self-pairs."""
    vectors = list(vectors)
    id_index = {vector_id: n for n, vector_id in enumerate({row[0] for row in vectors})}
    feature_index = {
        feature: n for n, feature in enumerate({row[1] for row in vectors})
    }
    matrix = np.zeros((len(id_index), len(feature_index)))
    for vector_id, feature, weight in vectors:
        matrix[id_index[vector_id], feature_index[feature]] += weight
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    similarities = (matrix @ matrix.T).tolist()
    return {
        a: {
            b: similarities[i][j]
            for b, j in id_index.items()
            if i != j and similarities[i][j] > 0
        }
        for a, i in id_index.items()
    }


def neighbour_recall(
    retrieved: Iterable[tuple[str, str, float]],
    ground_truth: Mapping[str, Mapping[str, float]],
    k: int,
) -> float:
    """Return recall@k, counting similarities within 0.01 of the true top k as hits."""
    top_k = {
        vector_id: sorted(scores.values())[-k:]
        for vector_id, scores in ground_truth.items()
    }
    hits = 0
    for vector_id, neighbour, similarity in retrieved:
        assert abs(similarity - ground_truth[vector_id][neighbour]) < 1e-9
        hits += similarity >= top_k[vector_id][0] - 0.01
    return hits / sum(map(len, top_k.values()))
