"""A layer of gated recurrent units and its training step, for many sequences at once.

Arrays have time first: (steps, sequences, values). A state holds ``size`` values, and each input
comes as its share of the three gates: update, reset and candidate.
"""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Runner:
    """Steps without training: moves the states of many sequences on, in place.

    ``inputs`` has a row of gate inputs for each symbol. The three gates have arrays of their own,
    so that numpy runs through contiguous memory. Since the logistic function is
    0.5 * tanh(0.5 * x) + 0.5, half of the factors go into the arrays beforehand.
    """

    def __init__(self, inputs: np.ndarray, weights: np.ndarray):
        size = weights.shape[0]
        gates = [slice(0, size), slice(size, 2 * size), slice(2 * size, 3 * size)]
        self.inputs = [np.ascontiguousarray(inputs[:, g]) * np.float32(f) for g, f in zip(gates, (0.5, 0.5, 1))]
        self.weights = [np.ascontiguousarray(weights[:, g]) * np.float32(0.5) for g in gates]

    def step(self, symbols: np.ndarray, state: np.ndarray) -> None:
        update, reset, fresh = (state @ w for w in self.weights)
        for gate, table in ((update, self.inputs[0]), (reset, self.inputs[1])):
            gate += np.take(table, symbols, axis=0)
            np.tanh(gate, out=gate)
            gate += 1
        fresh *= reset
        fresh += np.take(self.inputs[2], symbols, axis=0)
        np.tanh(fresh, out=fresh)
        state -= fresh
        update *= 0.5
        state *= update
        state += fresh


def forward(inputs: np.ndarray, state: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, list]:
    """The states after each step, and what :func:`backward` needs."""
    size, states, seen = state.shape[1], [], []
    for x in inputs:
        own = state @ weights
        gates = sigmoid(x[:, : 2 * size] + own[:, : 2 * size])
        update, reset = gates[:, :size], gates[:, size:]
        fresh = np.tanh(x[:, 2 * size :] + reset * own[:, 2 * size :])
        seen.append((state, update, reset, fresh, own[:, 2 * size :]))
        state = fresh + update * (state - fresh)
        states.append(state)
    return np.stack(states), seen


def backward(slopes: np.ndarray, seen: list, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From the loss's slopes by state: its slopes by input and by weights, back through time."""
    by_input, by_weights = [], np.zeros_like(weights)
    later = np.zeros_like(slopes[0])
    for slope, (state, update, reset, fresh, own) in zip(slopes[::-1], seen[::-1]):
        slope = slope + later
        to_fresh = slope * (1 - update) * (1 - fresh**2)
        to_update = slope * (state - fresh) * update * (1 - update)
        to_reset = to_fresh * own * reset * (1 - reset)
        by_input.append(np.concatenate([to_update, to_reset, to_fresh], axis=1))
        through = np.concatenate([to_update, to_reset, to_fresh * reset], axis=1)
        by_weights += state.T @ through
        later = slope * update + through @ weights.T
    return np.stack(by_input[::-1]), by_weights


class Adam:
    """Adam steps on a dictionary of arrays, with slopes clipped by their total length."""

    def __init__(self, model: dict[str, np.ndarray], rate: float):
        self.model, self.rate, self.count = model, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in model.items()}
        self.square = {k: np.zeros_like(v) for k, v in model.items()}

    def update(self, slopes: dict[str, np.ndarray], scale: float = 1.0) -> None:
        self.count += 1
        length = float(np.sqrt(sum(float((s**2).sum()) for s in slopes.values())))
        clip = min(1.0, 1.0 / max(length, 1e-9))
        # A plain float, so that arrays of 32 bits stay so.
        rate = float(self.rate * scale * (1 - 0.999**self.count) ** 0.5 / (1 - 0.9**self.count))
        for k, slope in slopes.items():
            self.mean[k] += 0.1 * (clip * slope - self.mean[k])
            self.square[k] += 0.001 * ((clip * slope) ** 2 - self.square[k])
            self.model[k] -= (rate * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)).astype(self.model[k].dtype)


def summed_rows(rows: np.ndarray, index: np.ndarray, length: int) -> np.ndarray:
    """The sum of all ``rows`` that have the same ``index``, for each index below ``length``."""
    out = np.zeros((length, rows.shape[1]), rows.dtype)
    order = np.argsort(index, kind="stable")
    starts = np.flatnonzero(np.diff(index[order], prepend=-1))
    if len(order):
        out[index[order][starts]] = np.add.reduceat(rows[order], starts)
    return out
