"""Brute-force PageRank used as a reference implementation in tests."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import permutations

import pytest


def brute_force_pagerank(baskets, damping, iterations):
    """Return each item's degree in the co-purchase graph and its PageRank score, wrapped in `pytest.approx`."""
    adjacency = {item: Counter() for basket in baskets for item in basket}
    for basket in baskets:
        for src, dst in permutations(basket, 2):
            adjacency[src][dst] += 1
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(iterations):
        contributions = defaultdict(float)
        for item, score in scores.items():
            weights = adjacency[item] or Counter(adjacency.keys())
            total_weight = weights.total()
            for dst, weight in weights.items():
                contributions[dst] += damping * score * weight / total_weight
        scores = {
            item: contributions[item] + (1 - damping) / len(adjacency)
            for item in adjacency
        }
    return {
        item: (len(adjacency[item]), pytest.approx(scores[item], rel=1e-9))
        for item in adjacency
    }
