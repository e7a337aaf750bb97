"""Per-shard n-gram counting, discounting and lookup. An n-gram is a row of word ids."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Counts above this threshold are considered reliable and are not discounted (Katz, 1987).
MAX_DISCOUNTED_COUNT = 5


@dataclass(frozen=True)
class Discounts:
    """Good-Turing discount amounts, indexed by count from 0 to the first undiscounted count."""

    taken: np.ndarray

    @classmethod
    def good_turing(cls, counts_of_counts: np.ndarray) -> "Discounts":
        """Estimate discounts from `counts_of_counts[r]`, the number of n-grams seen r times.

        The input runs up to the first undiscounted r. A count is not discounted if its discount
        ratio falls outside (0, 1), as can happen in tiny corpora.
        """
        counts = np.arange(MAX_DISCOUNTED_COUNT + 2)
        tokens = counts * np.asarray(counts_of_counts, float)
        with np.errstate(divide="ignore", invalid="ignore"):
            correction = tokens[-1] / tokens[1]
            ratios = np.append(
                (tokens[1:] / tokens[:-1] - correction) / (1 - correction), 1
            )
        return cls(counts * (1 - np.where((ratios > 0) & (ratios < 1), ratios, 1)))

    def freed(self, counts: np.ndarray) -> np.ndarray:
        """Return the amount subtracted from each count and reserved for unseen words."""
        return self.taken.take(counts, mode="clip")

    def kept(self, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts."""
        return counts - self.freed(counts)


def compute_backoff_mass(
    totals: np.ndarray, discounts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's denominator and the probability mass reserved for unseen words.

    A context with no discounted counts gets a pseudocount of one for unseen words. Otherwise they
    would have zero probability after that context.
    """
    pseudocount = discounts == 0
    return totals + pseudocount, (discounts + pseudocount) / (totals + pseudocount)


def hash_contexts(contexts: np.ndarray) -> np.ndarray:
    """Hash each row to a non-negative partition key. N-grams are always compared by their ids."""
    keys = np.zeros(len(contexts), np.uint64)
    for column in contexts.T:
        keys = (keys + column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> 29
    return (keys >> 2).view(np.int64)


@dataclass(frozen=True)
class NgramPartitioner:
    """Partitions n-grams by context, so each context's counts can be normalised within one shard.

    `crowded` holds the keys of skewed contexts, which are too frequent for one shard. Each is
    salted by the following word across the number of shards given in `spreads`.
    """

    shards: int
    crowded: np.ndarray
    spreads: np.ndarray

    def spread(self, keys: np.ndarray) -> np.ndarray:
        """Return the number of shards each context key is salted across (1 if not skewed)."""
        indices = pc.index_in(keys, pa.array(self.crowded)).fill_null(-1).to_numpy()
        return np.append(self.spreads, 1)[indices]

    def of(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the shard id of each n-gram."""
        keys = hash_contexts(ngrams[:, :-1])
        return (keys + ngrams[:, -1] % self.spread(keys)) % self.shards


def find_group_starts(rows: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_start = np.arange(len(rows)) == 0
    for column in rows.T:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def sum_counts_by_key(rows: np.ndarray) -> np.ndarray:
    """Sum the last column, grouped and sorted by all other columns."""
    keys = np.zeros(len(rows), np.int64)
    for column in rows.T[:-1]:
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix > 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + column
    order = np.argsort(keys)
    starts = find_group_starts(keys[order, None])
    aggregated = rows.take(order[starts], 0)
    aggregated[:, -1] = np.add.reduceat(rows[order, -1], starts)
    return aggregated


class SortedNgramIndex:
    """A trie-like index over sorted, distinct n-grams, for looking up n-grams and contexts."""

    def __init__(self, ngrams: np.ndarray, ids: int):
        self._ids = ids
        self._levels = []
        nodes = np.zeros(len(ngrams), np.int64)
        for column in ngrams.T:
            keys = nodes * ids + column
            is_start = np.diff(keys, prepend=-1) > 0
            self._levels.append(pa.array(keys[is_start]))
            nodes = np.cumsum(is_start) - 1

    def find(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the context index and n-gram index of each n-gram, or -1 where not found."""
        path = [np.zeros(len(ngrams), np.int64)]
        for level, column in zip(self._levels, ngrams.T):
            indices = pc.index_in(path[-1] * self._ids + column, level)
            path.append(indices.fill_null(-1).to_numpy().astype(np.int64))
        return path[-2], path[-1]
