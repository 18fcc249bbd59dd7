"""Brute-force, single-machine reference implementations of the distributed operators."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from decimal import Decimal
from itertools import count

import numpy as np

from erario.vocabulary import (
    CARRIED_UNVERIFIED,
    CARRIED_VERIFIED,
    COMMITTED,
    PAID,
    STAGES,
    VERIFIED,
)


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance in code points."""
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def roots_by_search(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component using depth-first search."""
    neighbours = defaultdict(set)
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    roots: dict[int, int] = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += neighbours[node]
    return roots


def compute_neighbour_recall(
    vectors: Mapping[int, np.ndarray], pairs: list[tuple[int, int, float]], k: int
) -> float:
    """Return recall@k against an exact nearest-neighbour search, counting near ties as hits.

    Also assert that each point has ``k`` distinct neighbours, excluding itself, with correct cosine similarities.
    """
    index = {code: position for position, code in enumerate(vectors)}
    matrix = np.array([vector / np.linalg.norm(vector) for vector in vectors.values()])
    similarity = matrix @ matrix.T
    np.fill_diagonal(similarity, -2)
    kth_similarity = np.partition(similarity, -k, axis=1)[:, -k]

    assert len({(query, peer) for query, peer, _ in pairs}) == len(pairs)
    assert Counter(query for query, _, _ in pairs) == dict.fromkeys(vectors, k)
    assert all(
        abs(similarity[index[query], index[peer]] - score) < 1e-12
        for query, peer, score in pairs
    )
    return float(
        np.mean(
            [score >= kth_similarity[index[query]] - 1e-6 for query, _, score in pairs]
        )
    )


def compute_centroid_distances(
    matrix: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's Euclidean distance to its assigned cluster's centroid and to the nearest centroid."""
    clusters, assigned = np.unique(labels, return_inverse=True)
    distances = np.stack(
        [
            np.linalg.norm(matrix - matrix[labels == c].mean(axis=0), axis=1)
            for c in clusters
        ],
        axis=1,
    )
    return distances[np.arange(len(matrix)), assigned], distances.min(axis=1)


def compute_nearest_centroid_share(matrix: np.ndarray, labels: np.ndarray) -> float:
    """Return the fraction of rows assigned to their nearest centroid, including ties."""
    assigned_distances, nearest_distances = compute_centroid_distances(matrix, labels)
    return float(np.mean(assigned_distances <= nearest_distances))


def roc_area(scores: np.ndarray, labels: np.ndarray) -> float:
    """Return the ROC AUC: the probability that a positive scores higher than a negative, counting ties as half."""
    return float(np.mean(np.sign(scores[labels][:, None] - scores[~labels]) + 1) / 2)


def recover_missing_cells(
    values: dict[tuple[str, str], Decimal | None],
) -> Iterator[tuple]:
    """Solve for one budget function's missing ``(stage, part)`` cells, evaluating all equations in each round."""
    parts = {"all", *(part for _, part in values)}
    stage_identities = [
        (COMMITTED, VERIFIED, CARRIED_UNVERIFIED),
        (VERIFIED, PAID, CARRIED_VERIFIED),
    ]
    equations = [
        [(stage, part) for part in ["all", *parts - {"all"}]] for stage in STAGES
    ]
    equations += [
        [(stage, part) for stage in identity]
        for part in parts
        for identity in stage_identities
    ]
    for round_no in count(1):
        candidates = {cell: [] for cell, value in values.items() if value is None}
        for total, *addends in equations:
            if len(missing := candidates.keys() & [total, *addends]) == 1:
                known_sum = sum(values.get(cell) or 0 for cell in addends)
                candidates[min(missing)].append(
                    known_sum if total in missing else values.get(total, 0) - known_sum
                )
        solved = {
            cell: vals[0] for cell, vals in candidates.items() if len(set(vals)) == 1
        }
        yield from (
            (*cell, "recovered", value, round_no, len(candidates[cell]))
            for cell, value in solved.items()
        )
        values = values | solved
        if not solved:
            yield from (
                (*cell, "conflict" if vals else "open", None, None, None)
                for cell, vals in candidates.items()
            )
            return
