"""NumPy routines that each task runs on its blocks of linear model training data."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Error in ln(1 + units) at which the demand loss switches from quadratic to linear.
HUBER_THRESHOLD = 0.1
# Rows per slice. Sorting or upcasting rows takes up to ten times their memory.
SLICE_ROWS = 4096

KeyStatistics = tuple[np.ndarray, np.ndarray, np.ndarray]


class Block(NamedTuple):
    """Training rows stored as arrays, with rows along the last axis.

    Features are identified by the sorted integer ``keys``. ``tokens`` and ``measures`` hold indices
    into ``keys``, and ``values`` holds the values of the measures (numeric features).
    """

    keys: np.ndarray
    tokens: np.ndarray
    measures: np.ndarray
    values: np.ndarray
    log_units: np.ndarray
    labels: np.ndarray
    class_weights: np.ndarray

    @classmethod
    def from_rows(cls, batch: pa.RecordBatch, measure_keys: np.ndarray) -> "Block":
        encoded = batch["token_keys"].flatten().dictionary_encode()
        keys = _sorted_union(encoded.dictionary.to_numpy(), measure_keys)
        indices = np.searchsorted(keys, encoded.dictionary).astype(np.int32)
        return cls(
            keys,
            indices[encoded.indices.to_numpy()].reshape(len(batch), -1).T.copy(),
            np.searchsorted(keys, measure_keys),
            lists_to_matrix(batch["values"]).T.copy(),
            # Copy because a view would keep the whole batch in memory.
            *(
                batch[name].to_numpy().copy()
                for name in ("log_units", "label", "weight")
            ),
        )

    @classmethod
    def joined(cls, blocks: list["Block"]) -> "Block":
        """Concatenate ``blocks`` in order, emptying the list to free each block once copied."""
        keys, end = _sorted_union(*(block.keys for block in blocks)), sum(
            len(block.labels) for block in blocks
        )
        measures = np.searchsorted(keys, blocks[0].keys[blocks[0].measures])
        row_arrays = {
            name: np.empty((*array.shape[:-1], end), array.dtype)
            for name, array in blocks[0]._asdict().items()
            if name not in ("keys", "measures")
        }
        while blocks:
            block = blocks.pop()
            indices = np.searchsorted(keys, block.keys).astype(np.int32)
            block, start = block._replace(tokens=indices[block.tokens]), end - len(
                block.labels
            )
            for name, array in row_arrays.items():
                array[..., start:end] = getattr(block, name)
            end = start
        return cls(keys=keys, measures=measures, **row_arrays)

    def outputs(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's dot product with ``weights``, which has one entry per block key."""
        measure_outputs = np.einsum("m,mr", weights[self.measures], self.values)
        return sum(map(weights.take, self.tokens), measure_outputs)

    def gradient(self, output_grads: np.ndarray) -> np.ndarray:
        """Return the gradient per key: loss derivative times feature value, summed over rows."""
        grad = np.bincount(
            self.measures, np.einsum("mr,r", self.values, output_grads), len(self.keys)
        )
        # np.add.at would be twenty times slower here: it has no fast path for unpickled arrays.
        for indices in self.tokens:
            grad += np.bincount(indices, output_grads, len(self.keys))
        return grad

    def moments(self) -> np.ndarray:
        """Return the measures' Gram matrix, plus a last row of dot products with log units."""
        chunks = (
            np.vstack([self.values[:, rows], self.log_units[rows]])
            for rows in self._slices()
        )
        return sum(chunk @ chunk[:-1].T for chunk in chunks)

    def key_statistics(self) -> KeyStatistics:
        """Return the keys with the row count and maximum absolute value of each."""
        counts = np.zeros(len(self.keys), np.int64)
        max_abs = np.zeros(len(self.keys))
        for rows in self._slices():
            _, indices, sums = sparse_rows(
                self.tokens.T[rows], self.measures, self.values.T[rows]
            )
            np.add.at(counts, indices, 1)
            np.maximum.at(max_abs, indices, np.abs(sums))
        return self.keys, counts, max_abs

    def _slices(self) -> list[slice]:
        return [
            slice(row, row + SLICE_ROWS)
            for row in range(0, len(self.labels), SLICE_ROWS)
        ]


def sparse_rows(
    token_slots: np.ndarray, measure_slots: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert features to sorted (row, slot, value) COO entries, summing slot collisions."""
    slots = np.hstack(
        [token_slots, np.broadcast_to(measure_slots, values.shape)], dtype="i4"
    )
    order = np.argsort(slots)
    slots = np.take_along_axis(slots, order, axis=1)
    data = np.take_along_axis(
        np.hstack([np.ones(token_slots.shape), values]), order, axis=1
    )
    starts = np.flatnonzero(np.diff(slots, prepend=-1))
    return (
        starts // slots.shape[1],
        slots.ravel()[starts],
        np.add.reduceat(data.ravel(), starts),
    )


def merge_statistics(first: KeyStatistics, second: KeyStatistics) -> KeyStatistics:
    """Merge the key statistics of two sets of rows."""
    all_keys = _sorted_union(first[0], second[0])
    counts = [
        lookup_values(keys, count, all_keys) for keys, count, _ in (first, second)
    ]
    maxima = [
        lookup_values(keys, max_abs, all_keys) for keys, _, max_abs in (first, second)
    ]
    return all_keys, np.add(*counts), np.maximum(*maxima)


def _sorted_union(*key_arrays: np.ndarray) -> np.ndarray:
    """Return the sorted distinct keys.

    Avoids NumPy's union, which builds a hash table several times the size of the keys.
    """
    sorted_keys = np.concatenate(key_arrays)
    sorted_keys.sort()
    return sorted_keys[np.append(True, sorted_keys[1:] != sorted_keys[:-1])]


def lists_to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def lookup_values(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Look up ``query_keys`` in sorted ``keys``, along the last axis of ``values``; 0 if absent."""
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[..., indices], 0.0)


def sigmoid(outputs: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return (1 + np.tanh(outputs / 2)) / 2


class Losses(NamedTuple):
    """Per-row losses and their derivatives with respect to the model output."""

    values: np.ndarray
    slopes: np.ndarray


def huber_loss(outputs: np.ndarray, block: Block) -> Losses:
    """Compute the Huber loss on log units, which limits the influence of bulk orders."""
    residuals = outputs - block.log_units
    output_grads = np.clip(residuals, -HUBER_THRESHOLD, HUBER_THRESHOLD)
    return Losses(output_grads * (residuals - output_grads / 2), output_grads)


def logistic_loss(outputs: np.ndarray, block: Block) -> Losses:
    """Compute the class-weighted negative log likelihood of the stock-pressure label."""
    weights = block.class_weights
    labels = block.labels
    losses = np.logaddexp(0, outputs) - labels * outputs
    return Losses(weights * losses, weights * (sigmoid(outputs) - labels))


@dataclass(frozen=True)
class Objective:
    """L2-regularized objective: mean ``loss`` plus ``l2`` / 2 times the sum of squared weights."""

    loss: Callable[[np.ndarray, Block], Losses]
    l2: float


# Training objectives for the two linear models.
DEMAND_OBJECTIVE = Objective(huber_loss, l2=5e-5)
PRESSURE_OBJECTIVE = Objective(logistic_loss, l2=1e-4)
