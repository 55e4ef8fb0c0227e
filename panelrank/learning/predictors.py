"""Fitted models that are a few arrays, and score a matrix of features inside a task."""

from abc import ABC, abstractmethod
from dataclasses import dataclass, fields, is_dataclass
from typing import Self

import numpy as np


class Predictor(ABC):
    """A dataclass of arrays, numbers, trees and lists of those."""

    @abstractmethod
    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """One column per class, for inputs with NaN for null. Equal rows get equal results."""

    def describe(self) -> dict:
        """The whole model as plain lists and dictionaries, for JSON."""
        return _to_serializable(self)

    @classmethod
    def restore(cls, description: dict) -> Self:
        """The inverse of `describe`, for a model whose fields are all arrays."""
        return cls(**_deserialize_arrays(description))


@dataclass(frozen=True)
class Tree:
    """A binary tree with a `value` per node. Node 0 is the root, and a leaf has 0 as its `left` child.

    Rows whose `feature` exceeds the node's `threshold` go to the node after the left child. Nulls go left.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    @classmethod
    def restore(cls, description: dict) -> "Tree":
        return cls(**_deserialize_arrays(description))

    def leaves(self, inputs: np.ndarray) -> np.ndarray:
        """The node that each row ends in."""
        nodes = np.zeros(len(inputs), np.intp)
        moving = np.flatnonzero(self.left[nodes])
        while len(moving):
            at = nodes[moving]
            nodes[moving] = reached = self.left[at] + (
                inputs[moving, self.feature[at]] > self.threshold[at]
            )
            moving = moving[self.left[reached] > 0]
        return nodes

    def column_leaves(self, columns: np.ndarray) -> np.ndarray:
        """The `leaves` of transposed inputs. Each split compares a whole column, which is faster in a small tree."""
        nodes = np.zeros(columns.shape[1], np.min_scalar_type(len(self.left)))
        thresholds = self.threshold.astype(columns.dtype)
        kind = nodes.dtype.type
        for node in np.flatnonzero(self.left).tolist():
            steps = (columns[self.feature[node]] > thresholds[node]).view(
                np.uint8
            ) + kind(self.left[node] - node)
            nodes += (nodes == node).view(np.uint8) * steps
        return nodes

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        return self.value[self.leaves(inputs)]


def log_softmax(scores: np.ndarray) -> np.ndarray:
    """The logarithms of probabilities that are proportional to the exponentials of each row's scores."""
    shifted = scores - scores.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def linear_scores(
    inputs: np.ndarray, coefficients: np.ndarray, intercepts: np.ndarray
) -> np.ndarray:
    """One score per row of `coefficients`, with null as 0. Unlike a matrix product, it rounds equal rows alike."""
    return (np.nan_to_num(inputs)[:, None, :] * coefficients).sum(axis=2) + intercepts


def _to_serializable(part: object) -> object:
    if is_dataclass(part):
        return {
            field.name: _to_serializable(getattr(part, field.name))
            for field in fields(part)
        }
    if isinstance(part, (list, tuple)):
        return [_to_serializable(entry) for entry in part]
    return part.tolist() if isinstance(part, (np.ndarray, np.generic)) else part


def _deserialize_arrays(description: dict) -> dict[str, np.ndarray]:
    return {name: np.array(values) for name, values in description.items()}
