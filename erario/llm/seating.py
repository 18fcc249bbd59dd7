"""Gibbs sampling steps for the Chinese restaurant representation of a Pitman-Yor process (Teh, 2006).

Predictions depend on a seating arrangement only through the table count of each dish. Each step therefore
samples that count directly, reseating all customers of the dish at once: ``t`` tables for ``c`` customers
have weight ``S(c, t) * new_table_weight**t``. ``S`` is the generalised Stirling number, which sums over all
such arrangements, and ``new_table_weight`` is the weight of opening a new table for that dish.
"""

import math
from collections import Counter
from collections.abc import Mapping

import numpy as np

_TABULATED_CUSTOMERS = 256
_STRENGTHS = np.geomspace(0.1, 1e6, 141)

_Sizes = np.ndarray | Mapping[int, int]


def _log_stirling(discount: float, max_customers: int) -> np.ndarray:
    """Tabulate ``log S(c, t)``: each customer opens a table or joins one in proportion to its size minus the discount."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[0, 0] = 0
    for n_seated in range(max_customers):
        tables = np.arange(1, n_seated + 1)
        log_s[n_seated + 1, 1:] = log_s[n_seated, :-1]
        log_join_weights = log_s[n_seated, tables] + np.log(
            n_seated - discount * tables
        )
        log_s[n_seated + 1, tables] = np.logaddexp(
            log_s[n_seated + 1, tables], log_join_weights
        )
    return log_s


def _sample_tables_approx(
    customers: np.ndarray,
    new_table_weight: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts beyond the Stirling lookup from a binomial matching the saddle-point mean and variance."""
    low = np.full(len(customers), -600.0)
    high = np.zeros(len(customers))
    for _ in range(60):
        mid = (low + high) / 2
        exceeds_target = (
            -new_table_weight * np.expm1(mid) * np.exp((discount - 1) * mid)
            > customers - 1
        )
        low = np.where(exceeds_target, mid, low)
        high = np.where(exceeds_target, high, mid)
    mean = -new_table_weight / discount * np.expm1(discount * low)
    success_prob = np.clip(
        (customers - 1) / mean / (1 + (1 - discount) * np.expm1(-low)), 1e-3, 1
    )
    trials = np.maximum(np.rint(mean / success_prob), np.ceil(mean)).astype(np.int64)
    return np.minimum(1 + rng.binomial(trials, mean / trials), customers)


def sample_tables(
    customers: np.ndarray,
    new_table_weight: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the table count of each dish, given its customer count and new-table weight."""
    tables = np.ones_like(customers)
    use_approx = customers > _TABULATED_CUSTOMERS
    tables[use_approx] = _sample_tables_approx(
        customers[use_approx], new_table_weight[use_approx], discount, rng
    )
    exact_indices = np.flatnonzero((customers > 1) & ~use_approx)
    exact_indices = exact_indices[np.argsort(customers[exact_indices], kind="stable")]
    counts, starts = np.unique(customers[exact_indices], return_index=True)
    log_s = _log_stirling(discount, counts.max(initial=0))
    for count, dishes in zip(counts, np.split(exact_indices, starts[1:])):
        log_weights = log_s[count, 1 : count + 1, None] + np.arange(count)[
            :, None
        ] * np.log(new_table_weight[dishes])
        cumulative = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
        tables[dishes] = 1 + (
            cumulative < rng.random(len(dishes)) * cumulative[-1]
        ).sum(axis=0)
    return tables


def sample_strength(
    customers: _Sizes, tables: _Sizes, discount: float, rng: np.random.Generator
) -> float:
    """Sample the strength parameter shared by restaurants with the given totals, under a log-uniform prior.

    Totals are given either per restaurant or as a histogram mapping each total to its number of restaurants.
    """

    def sum_log_rising_factorials(bases: np.ndarray, totals: _Sizes) -> np.ndarray:
        values, frequencies = (
            np.array(sorted(Counter(totals).items()), np.int64).reshape(-1, 2).T
        )
        log_gamma = np.vectorize(math.lgamma, otypes=[float])
        return (
            log_gamma(bases[:, None] + values) - log_gamma(bases)[:, None]
        ) @ frequencies

    log_weights = sum_log_rising_factorials(
        _STRENGTHS / discount, tables
    ) - sum_log_rising_factorials(_STRENGTHS, customers)
    return float(_STRENGTHS[np.argmax(log_weights + rng.gumbel(size=len(_STRENGTHS)))])
