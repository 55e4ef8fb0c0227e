"""Small numpy idioms for ragged data inside tasks."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# The multipliers of the SplitMix64 finalizer.
_HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def hash_columns(*columns: np.ndarray) -> np.ndarray:
    """One well-spread unsigned 64-bit hash per row of some integer columns."""
    mixed = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        mixed += column.astype(np.uint64, copy=False)
        mixed *= _HASH_MULTIPLIERS[0]
    mixed ^= mixed >> 29
    mixed *= _HASH_MULTIPLIERS[1]
    return mixed ^ (mixed >> 32)


def offsets(lengths) -> np.ndarray:
    """Where each of some consecutive pieces starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, end to end."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the stretches of rows that are equal in all the columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The place of each key among the sorted ones. A missing key gets the place after the last."""
    places = np.searchsorted(sorted_keys, keys)
    if len(sorted_keys):
        places[sorted_keys.take(places, mode="clip") != keys] = len(sorted_keys)
    return places


def bounded_slices(
    sizes: np.ndarray, limit: int, max_items: int | None = None
) -> Iterator[slice]:
    """Cut items into consecutive slices whose sizes add up to `limit` at most. A larger item stands alone."""
    bounds, start = offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        stop = min(stop, start + max_items) if max_items else stop
        yield slice(start, stop)
        start = stop


@dataclass(frozen=True)
class Ragged:
    """Rows of different lengths, end to end. Row `i` is ``values[bounds[i] : bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def concat(cls, parts: Sequence["Ragged"]) -> "Ragged":
        lengths = np.concatenate([np.diff(part.bounds) for part in parts])
        return cls(np.concatenate([part.values for part in parts]), offsets(lengths))

    def take(self, rows: np.ndarray) -> "Ragged":
        starts = self.bounds[rows]
        lengths = self.bounds[rows + 1] - starts
        return Ragged(self.values[ranges(starts, lengths)], offsets(lengths))

    def joined(self, bounds: np.ndarray) -> "Ragged":
        """The rows between each two `bounds` as one row."""
        return Ragged(self.values, self.bounds[bounds])

    def emptied(self, is_empty: np.ndarray) -> "Ragged":
        """The same number of rows, with no values in the marked ones."""
        lengths = np.diff(self.bounds)
        return Ragged(
            self.values[np.repeat(~is_empty, lengths)], offsets(lengths * ~is_empty)
        )
