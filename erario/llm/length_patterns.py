"""Plan sequence packing from a length histogram (Krell et al., 2021).

Planning cost and plan size depend only on the sequence capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import product
from typing import NamedTuple

import numpy as np

# Limits for pattern fitting: the number of length classes (buckets of similar lengths) and of pieces per pattern.
_NUM_LENGTH_CLASSES = 256
_MAX_PATTERN_PIECES = 3


class Layout(NamedTuple):
    """A layout shared by ``repeats`` sequences: ``room`` is the unused capacity, ``lengths`` the pieces per length."""

    room: int
    repeats: int
    lengths: Counter[int]


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimise ``||matrix @ x - target||`` subject to ``x >= 0``, using the Lawson-Hanson active-set method.

    The solution has at most as many positive entries as the matrix has rows, so rounding it adds little error.
    """
    solution = np.zeros(matrix.shape[1])
    gradient = matrix.T @ target
    tolerance = 1e-10 * gradient.max(initial=0)
    error = np.inf
    while gradient.max(initial=0) > tolerance:
        active = np.union1d(np.flatnonzero(solution), [gradient.argmax()])
        while len(active):
            columns = matrix[:, active]
            trial = np.linalg.solve(
                columns.T @ columns + 1e-12 * np.eye(len(active)), columns.T @ target
            )
            if trial.min() > 0:
                solution[active] = trial
                break
            current = solution[active]
            steps = np.where(
                trial > 0, np.inf, current / np.maximum(current - trial, 1e-30)
            )
            solution[active] = np.maximum(current + steps.min() * (trial - current), 0)
            solution[active[steps.argmin()]] = 0
            active = np.flatnonzero(solution)
        residual = target - matrix[:, active] @ solution[active]
        if residual @ residual >= error:
            break
        error = residual @ residual
        gradient = matrix.T @ residual
    return solution


def _enumerate_patterns(
    total: int, max_pieces: int, max_length: int
) -> Iterator[tuple[int, ...]]:
    """Yield the descending integer partitions of ``total`` into at most ``max_pieces`` parts up to ``max_length``."""
    if total == 0:
        yield ()
        return
    for first in range(min(total, max_length), (total - 1) // max_pieces, -1):
        for rest in _enumerate_patterns(total - first, max_pieces - 1, first):
            yield first, *rest


def _fit_patterns(demand: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Return the length-class patterns that fill a sequence, with rounded repeat counts fitted to the demand."""
    num_classes = len(demand) - 1
    patterns = [
        pattern
        for pattern in _enumerate_patterns(
            num_classes, _MAX_PATTERN_PIECES, num_classes
        )
        if demand[list(pattern)].all()
    ]
    matrix = np.zeros((num_classes + 1, len(patterns)))
    for column, pattern in enumerate(patterns):
        np.add.at(matrix[:, column], list(pattern), 1)
    # Weight residuals by length, because short leftover pieces are easy to place.
    weights = np.arange(num_classes + 1) / num_classes
    repeats = non_negative_least_squares(matrix * weights[:, None], demand * weights)
    return [
        (pattern, round(count))
        for pattern, count in zip(patterns, repeats.tolist())
        if round(count)
    ]


def _fill_pattern(
    length_options: list[list[int]],
    repeats: int,
    available: Counter[int],
    capacity: int,
) -> Iterator[Layout]:
    """Yield a pattern's layouts and subtract their pieces from ``available``, most abundant combination first.

    ``length_options`` lists the allowed lengths for each piece but the last, which must fill the sequence exactly.
    """
    candidates = [
        Counter([*lengths, capacity - sum(lengths)])
        for lengths in product(*length_options)
    ]

    def max_repeats(candidate: Counter[int]) -> int:
        return min(available[length] // count for length, count in candidate.items())

    while num_sequences := min(
        repeats, max_repeats(best := max(candidates, key=max_repeats))
    ):
        available.subtract(
            {length: count * num_sequences for length, count in best.items()}
        )
        repeats -= num_sequences
        yield Layout(0, num_sequences, best)


def _pack_residuals(
    layouts: list[Layout], residuals: Counter[int], capacity: int
) -> list[Layout]:
    """Pack the remaining pieces using best-fit decreasing, updating identical sequences in bulk."""
    layouts = sorted(layouts, key=lambda layout: layout.room)
    for length, remaining in sorted(residuals.items(), reverse=True):
        while remaining:
            index = bisect_left(layouts, length, key=lambda layout: layout.room)
            best_fit = (
                layouts.pop(index)
                if index < len(layouts)
                else Layout(capacity, remaining, Counter())
            )
            per_sequence = min(best_fit.room // length, remaining)
            repeats = min(best_fit.repeats, remaining // per_sequence)
            filled = Layout(
                best_fit.room - per_sequence * length,
                repeats,
                best_fit.lengths + Counter({length: per_sequence}),
            )
            for layout in (
                filled,
                best_fit._replace(repeats=best_fit.repeats - repeats),
            ):
                if layout.repeats and layout.lengths:
                    insort(layouts, layout, key=lambda other: other.room)
            remaining -= per_sequence * repeats
    return layouts


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[Layout]:
    """Return layouts with exactly one slot per piece, given a histogram of piece lengths up to ``capacity``."""
    num_classes = min(capacity, _NUM_LENGTH_CLASSES)
    available = Counter(histogram)
    lengths_by_class: list[list[int]] = [[] for _ in range(num_classes + 1)]
    for length in sorted(available):
        lengths_by_class[round(length * num_classes / capacity)].append(length)
    demand = np.array(
        [sum(available[length] for length in lengths) for lengths in lengths_by_class],
        float,
    )
    layouts = [
        layout
        for pattern, repeats in _fit_patterns(demand)
        for layout in _fill_pattern(
            [lengths_by_class[class_id] for class_id in pattern[:-1]],
            repeats,
            available,
            capacity,
        )
    ]
    return _pack_residuals(layouts, available, capacity)
