"""Quantile binning of features, so trees can find splits from histograms instead of sorting rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from panelrank.functions.draws import uniform
from panelrank.functions.sql import literal
from panelrank.learning.data import TrainingRows
from panelrank.operators.batches import columns_to_matrix

MAX_BINS = 255

# Approximate cap on the rows sampled by key hash to compute quantile edges. Binning and training still use all rows.
EDGE_SAMPLE_ROWS = 50_000

_NULL_BIN_EDGE = np.finfo(float).min


@dataclass(frozen=True)
class Bins:
    """Upper bin `edges` for each feature. Bin 0 holds nulls, and the last bin holds values above the highest edge.

    Histograms are flat arrays with one cell per bin, concatenated in feature order.
    """

    edges: Sequence[np.ndarray]

    @cached_property
    def starts(self) -> np.ndarray:
        """The histogram offset of each feature, followed by the total number of cells."""
        return np.cumsum([0, *(len(feature_edges) + 1 for feature_edges in self.edges)])

    @cached_property
    def features(self) -> np.ndarray:
        """The feature index of each histogram cell."""
        return np.repeat(np.arange(len(self.edges)), np.diff(self.starts))

    def codes(self, inputs: np.ndarray) -> np.ndarray:
        """Encode each value as a ``uint8`` bin index."""
        columns = zip(
            self.edges, np.nan_to_num(inputs, nan=_NULL_BIN_EDGE).T, strict=True
        )
        return np.column_stack(
            [
                np.searchsorted(edges, values).astype(np.uint8)
                for edges, values in columns
            ]
        )

    def cut_after(self, cell_index: int) -> tuple[int, int, float]:
        """Return the feature index, bin index and threshold for a split after the given histogram cell."""
        feature_index = int(self.features[cell_index])
        bin_index = int(cell_index - self.starts[feature_index])
        return feature_index, bin_index, float(self.edges[feature_index][bin_index])


def fit_bins(
    training: TrainingRows, max_bins: int = MAX_BINS, edge_rows: int = EDGE_SAMPLE_ROWS
) -> Bins:
    """Fit approximately equal-frequency bins. Low-cardinality features get one bin per distinct value."""
    if not 3 <= max_bins <= MAX_BINS:
        raise ValueError(f"The number of bins must lie between 3 and {MAX_BINS}.")
    is_sampled = f"{uniform(training.keys, 'bin edges')} < {literal(edge_rows / max(training.n_rows, 1))}"
    sample = columns_to_matrix(
        training.rows.filter(is_sampled).select(*training.features).toArrow(),
        training.features,
    )
    return Bins(
        [
            _compute_bin_edges(values[~np.isnan(values)], max_bins - 2)
            for values in sample.T
        ]
    )


def fit_midpoint_bins(sample: np.ndarray, max_bins: int) -> Bins:
    """Fit approximately equal-frequency bins to a null-free sample, with edges midway between adjacent values."""
    edges = []
    for values in sample.T:
        distinct = np.unique(values)
        is_edge = np.isin(distinct[:-1], _compute_bin_edges(values, max_bins - 2))
        edges.append(
            np.append(_NULL_BIN_EDGE, (distinct[:-1] + distinct[1:])[is_edge] / 2)
        )
    return Bins(edges)


def _compute_bin_edges(values: np.ndarray, max_edges: int) -> np.ndarray:
    edges = np.unique(values)
    if len(edges) > max_edges:
        edges = np.quantile(
            values, np.arange(1, max_edges + 1) / (max_edges + 1), method="lower"
        )
    return np.unique(np.append(edges, _NULL_BIN_EDGE))
