"""Brute-force reference implementations for results that are not expressed in plain SQL."""

import itertools
import re
import unicodedata
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np

from tests.compare import connect
from tillroll.crosscheck import SHARED_CTES


def select(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query with the shared cross-check CTEs in scope and return its rows."""
    with connect(data_dir) as conn:
        return conn.execute(f"WITH {SHARED_CTES} SELECT * FROM ({sql})").fetchall()


def read_baskets(data_dir: str) -> list[list[str]]:
    rows = select(
        data_dir, "SELECT list(item_name) FROM basket_items GROUP BY receipt_id"
    )
    return [item_names for (item_names,) in rows]


def count_pairs(baskets) -> Counter:
    return Counter(
        pair
        for basket in baskets
        for pair in itertools.combinations(sorted(set(basket)), 2)
    )


def page_rank(baskets, damping: float = 0.85) -> list[tuple]:
    """Solve the PageRank linear system directly; return (name, degree, strength, score) rows."""
    pair_counts = count_pairs(baskets)
    index = {
        name: i for i, name in enumerate(sorted(set(itertools.chain(*pair_counts))))
    }
    weights = np.zeros((len(index), len(index)))
    for (a, b), count in pair_counts.items():
        weights[index[a], index[b]] = weights[index[b], index[a]] = count
    strength = weights.sum(axis=0)
    teleport = np.full(len(index), (1 - damping) / len(index))
    scores = np.linalg.solve(
        np.eye(len(index)) - damping * weights / strength, teleport
    )
    degree = (weights > 0).sum(axis=0)
    return list(
        zip(index, degree.tolist(), strength.astype(int).tolist(), scores.tolist())
    )


def components(edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_ids = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = root
                stack.extend(neighbours[node])
    return component_ids


def modularity(edges: dict[tuple, int], community: dict) -> float:
    total, volumes = sum(edges.values()), Counter()
    for (a, b), weight in edges.items():
        volumes[community[a]] += weight
        volumes[community[b]] += weight
    internal_weight = sum(
        weight for (a, b), weight in edges.items() if community[a] == community[b]
    )
    return internal_weight / total - sum(
        (volume / (2 * total)) ** 2 for volume in volumes.values()
    )


def jaccard(a, b) -> Fraction:
    return Fraction(len(set(a) & set(b)), len(set(a) | set(b)))


def name_bigrams(name: str) -> set[tuple[str, str]]:
    normalized = re.sub(
        "[A-Z]", lambda m: m[0].lower(), unicodedata.normalize("NFKC", name)
    )
    return set(itertools.pairwise(normalized.replace(" ", "")))
