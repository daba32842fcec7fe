"""Gibbs sampling of seating arrangements in a hierarchical Chinese restaurant process.

See Teh, "A Bayesian Interpretation of Interpolated Kneser-Ney" (2006). Each context is a
restaurant and each next word a dish. A dish's customers sit at tables, and every table sends one
customer to the same dish in the parent restaurant (the backoff context). Predictions depend on
the seating only through each dish's table count, so only that count is sampled.

Given an auxiliary Gamma variable per restaurant and the parent probabilities, dishes are
conditionally independent, so any task can resample any of them. Random numbers are derived by
hashing the n-gram and the sweep, so an n-gram's sampled table count is deterministic across tasks
and retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np

from tripledger.llm.arrays import rehash
from tripledger.llm.ngrams import Ngrams

# Columns of the totals array: an n-gram's customer count as a dish (CUSTOMERS), and its total
# customer and table counts as a restaurant (GUESTS, TABLES).
CUSTOMERS, GUESTS, TABLES = range(3)

# Table counts are sampled exactly up to this many customers, and from a normal approximation above it.
MAX_EXACT_CUSTOMERS = 128
# Sized so that a batch of weights fits in the CPU cache.
MAX_WEIGHTS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class FranchiseParams:
    """Discount and strength parameters per n-gram order (starting at 1), with a uniform base probability."""

    discounts: Sequence[float]
    strengths: Sequence[float]
    base_probability: float

    def reseat(
        self,
        ngrams: Ngrams,
        counts: np.ndarray,
        totals: np.ndarray,
        sweep: int,
        max_order: int,
    ) -> np.ndarray:
        """Resample table counts for n-grams up to `max_order`, given the previous seating's `totals`.

        Child n-grams need their parent dish's probability, which is sampled from a Beta
        distribution with the mean and concentration of its posterior.
        """
        customers = count_dish_customers(ngrams, counts, totals)
        tables = np.minimum(customers, 1)
        probs = np.full(ngrams.shorter, self.base_probability)
        for order, discount, strength in zip(
            range(1, max_order + 1), self.discounts, self.strengths
        ):
            dishes = ngrams.bounds[order] + np.flatnonzero(
                counts[ngrams.of_length(order)] > 1
            )
            contexts = ngrams.context[dishes]
            parent_probs = probs[ngrams.parent[dishes]]
            seeds = rehash(ngrams.keys[dishes], sweep)

            active_contexts = np.flatnonzero(np.bincount(contexts))
            context_rates = np.zeros(ngrams.shorter)
            shape = strength / discount + totals[active_contexts, TABLES]
            context_rates[active_contexts] = discount * sample_gamma(
                shape, rehash(~ngrams.keys[active_contexts], sweep)
            )
            tables[dishes] = sample_table_counts(
                customers[dishes],
                context_rates[contexts] * parent_probs,
                discount,
                seeds,
            )

            if order < max_order:
                dish_mass = customers[dishes] - discount * tables[dishes]
                backoff_mass = strength + discount * totals[contexts, TABLES]
                other_mass = np.maximum(
                    strength + totals[contexts, GUESTS] - backoff_mass - dish_mass, 0
                )
                weight = sample_gamma(
                    dish_mass + backoff_mass * parent_probs, rehash(seeds, -2)
                )
                probs[dishes] = weight / (
                    weight
                    + sample_gamma(
                        other_mass + backoff_mass * (1 - parent_probs), ~seeds
                    )
                )
        return tables

    def predict(
        self, ngrams: Ngrams, levels: Sequence[tuple[np.ndarray, ...]]
    ) -> np.ndarray:
        """Return P(last word | context) for each n-gram under a single seating arrangement.

        `levels` holds one tuple per n-gram order: the customer and table counts of that order's
        dishes, followed by the customer and table totals of all restaurants.
        """
        probs = np.full(len(ngrams.keys), self.base_probability)
        for order, (customers, tables, total_customers, total_tables) in enumerate(
            levels, 1
        ):
            discount = self.discounts[order - 1]
            strength = self.strengths[order - 1]
            dishes = ngrams.of_length(order)
            contexts = ngrams.context[dishes]
            backoff = (strength + discount * total_tables)[contexts] * probs[
                ngrams.parent[dishes]
            ]
            probs[dishes] = (customers - discount * tables + backoff) / (
                strength + total_customers
            )[contexts]
        return probs


def count_dish_customers(
    ngrams: Ngrams, counts: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return customers per dish: corpus counts for the highest order, child table counts for lower orders."""
    return np.concatenate([totals[:, CUSTOMERS], counts[ngrams.shorter :]])


def aggregate_table_counts(ngrams: Ngrams, tables: np.ndarray) -> np.ndarray:
    """Return the contribution of `tables` to the totals of the lower-order n-grams."""
    dishes = np.flatnonzero(tables)
    children = dishes[dishes >= ngrams.bounds[2]]
    parents = ngrams.parent[children]
    totals = np.zeros((ngrams.shorter, 3), np.int64)
    totals[:, CUSTOMERS] = np.bincount(parents, tables[children], len(totals))
    totals[:, GUESTS] = np.bincount(
        ngrams.context[parents], tables[children], len(totals)
    )
    totals[:, TABLES] = np.bincount(ngrams.context[dishes], tables[dishes], len(totals))
    return totals


def sample_table_counts(
    customers: np.ndarray, rate: np.ndarray, discount: float, seeds: np.ndarray
) -> np.ndarray:
    """Sample a table count t for c customers with probability proportional to S(c, t) * rate ** t.

    S is the generalized Stirling number: the total weight of all seatings of c customers at t tables.
    """
    tables = np.empty(len(customers), np.int64)
    log_rate = np.log(np.maximum(rate, 1e-30))
    sorted_indices = np.argsort(
        np.minimum(customers, MAX_EXACT_CUSTOMERS + 1).astype(np.uint8), kind="stable"
    )
    exact_indices, approx_indices = np.split(
        sorted_indices, [np.count_nonzero(customers <= MAX_EXACT_CUSTOMERS)]
    )
    for dishes, sampler in (
        (exact_indices, _sample_tables_exact),
        (approx_indices, _sample_tables_approx),
    ):
        tables[dishes] = sampler(
            customers[dishes], log_rate[dishes], discount, seeds[dishes]
        )
    return tables


def _log_stirling(discount: float) -> np.ndarray:
    """Build a lookup table of log S(c, t), indexed by [c, t]."""
    log_s = np.full((MAX_EXACT_CUSTOMERS + 1,) * 2, -np.inf)
    log_s[1, 1] = 0
    for customers in range(1, MAX_EXACT_CUSTOMERS):
        tables = np.arange(1, customers + 1)
        log_s[customers + 1, tables] = log_s[customers, tables] + np.log(
            customers - discount * tables
        )
        log_s[customers + 1, 1:] = np.logaddexp(
            log_s[customers + 1, 1:], log_s[customers, :-1]
        )
    return log_s.astype(np.float32)


def _sample_tables_exact(
    customers: np.ndarray, log_rate: np.ndarray, discount: float, seeds: np.ndarray
) -> np.ndarray:
    """Sample table counts by inverting the exact CDF. `customers` must be sorted in ascending order."""
    tables = np.ones(len(customers), np.uint8)
    log_stirling = _log_stirling(discount)
    log_rate = log_rate.astype(np.float32)
    uniform = _sample_uniform(seeds, 0).astype(np.float32)
    exponents = np.arange(len(log_stirling), dtype=np.float32)
    cumsum_matrix = np.tri(len(log_stirling), dtype=np.float32)
    bounds = np.searchsorted(customers, np.arange(2, MAX_EXACT_CUSTOMERS + 2)).tolist()
    for size, (group_start, group_end) in enumerate(pairwise(bounds), 2):
        for start in range(group_start, group_end, MAX_WEIGHTS_PER_BATCH // size):
            dishes = slice(start, min(start + MAX_WEIGHTS_PER_BATCH // size, group_end))
            weights = exponents[:size, None] * log_rate[dishes]
            weights += log_stirling[size, 1 : size + 1, None]
            weights -= weights.max(axis=0)
            cdf = cumsum_matrix[:size, :size] @ np.exp(
                weights.clip(-60, 0, out=weights), out=weights
            )
            tables[dishes] += (
                (cdf[:-1] < cdf[-1] * uniform[dishes])
                .view(np.uint8)
                .sum(axis=0, dtype=np.uint8)
            )
    return tables


def _sample_tables_approx(
    customers: np.ndarray, log_rate: np.ndarray, discount: float, seeds: np.ndarray
) -> np.ndarray:
    """Sample table counts as 1 (the first customer's table) plus a normal variate with saddle-point moments.

    The saddle point z solves rate * z * (1 - z) ** (discount - 1) = customers - 1; Newton's method finds its logit.
    """
    other_customers = customers - 1
    logit = target = np.log(other_customers) - log_rate
    for _ in range(6):
        log1m_z = -np.logaddexp(0, logit)
        logit = logit - (logit + discount * log1m_z - target) / (
            1 - discount + discount * np.exp(log1m_z)
        )
    log1m_z = -np.logaddexp(0, logit)
    mean = np.exp(log_rate) / discount * -np.expm1(discount * log1m_z)
    variance = mean - other_customers * np.exp(log1m_z) / (
        1 - discount + discount * np.exp(log1m_z)
    )
    samples = np.rint(
        mean + np.sqrt(np.maximum(variance, 0)) * _sample_normal(seeds, 0)
    )
    return 1 + np.clip(samples, 0, other_customers)


def sample_gamma(shape: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Sample Gamma(shape) by running Marsaglia-Tsang rejection sampling for shape + 1 and scaling down."""
    samples = np.empty(len(shape))
    pending = np.arange(len(shape))
    for stream in count(1, 3):
        if not len(pending):
            return np.maximum(
                samples * _sample_uniform(seeds, 0) ** (1 / shape), 1e-300
            )
        center = shape[pending] + 2 / 3
        normal = _sample_normal(seeds[pending], stream)
        root = np.maximum(1 + normal / np.sqrt(9 * center), 1e-30)
        cube = root * root * root
        samples[pending] = center * cube
        log_acceptance = normal * normal / 2 + center * (1 - cube + np.log(cube))
        pending = pending[
            np.log(_sample_uniform(seeds[pending], stream + 2)) >= log_acceptance
        ]


def _sample_uniform(seeds: np.ndarray, stream: int) -> np.ndarray:
    return ((rehash(seeds, stream) >> 12).view(np.int64) + 0.5) / 2**52


def _sample_normal(seeds: np.ndarray, stream: int) -> np.ndarray:
    """Sample standard normals with the Box-Muller transform. Consumes both `stream` and `stream + 1`."""
    return np.sqrt(-2 * np.log(_sample_uniform(seeds, stream))) * np.cos(
        2 * np.pi * _sample_uniform(seeds, stream + 1)
    )
