"""Training steps of ``gru`` for long windows of many sequences, in less time.

They compute the same as their namesakes there, but for rounding: whatever doesn't depend on the step
before is done for the whole window at once, and results go into arrays that are there already.
"""

from __future__ import annotations

import numpy as np

from dqlens.llm import gru


def forward(inputs: np.ndarray, state: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, tuple]:
    """The states after each step, and what :func:`backward` needs."""
    steps, sequences, size = len(inputs), *state.shape
    # Gates are kept apart, so that each is contiguous: (steps, gates, sequences, values).
    gates = np.ascontiguousarray(inputs.reshape(steps, sequences, 3, size).transpose(0, 2, 1, 3))
    weights = np.ascontiguousarray(weights.reshape(size, 3, size).transpose(1, 0, 2))
    states = np.empty((steps + 1, sequences, size), gates.dtype)
    own = np.empty((steps, sequences, size), gates.dtype)
    states[0] = state
    for t, (before, after) in enumerate(zip(states[:-1], states[1:])):
        both, fresh = gates[t, :2], gates[t, 2]
        both += before @ weights[:2]
        both *= 0.5
        np.tanh(both, out=both)
        both *= 0.5
        both += 0.5
        np.matmul(before, weights[2], out=own[t])
        fresh += both[1] * own[t]
        np.tanh(fresh, out=fresh)
        np.subtract(before, fresh, out=after)
        after *= both[0]
        after += fresh
    return states[1:], (states[:-1], gates, own)


def backward(slopes: np.ndarray, seen: tuple, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From the loss's slopes by state: its slopes by input and by weights, back through time."""
    states, gates, own = seen
    size = states.shape[2]
    update, reset, fresh = gates[:, 0], gates[:, 1], gates[:, 2]
    # What doesn't depend on later steps is computed for all of them at once.
    to_fresh = (1 - update) * (1 - fresh * fresh)
    to_update = (states - fresh) * update * (1 - update)
    to_reset = own * reset * (1 - reset)
    through = np.empty((*slopes.shape[:2], 3 * size), slopes.dtype)
    later = np.zeros_like(slopes[0])
    for t in reversed(range(len(slopes))):
        slope = slopes[t] + later
        to_fresh[t] *= slope
        np.multiply(slope, to_update[t], out=through[t, :, :size])
        np.multiply(to_fresh[t], to_reset[t], out=through[t, :, size : 2 * size])
        np.multiply(to_fresh[t], reset[t], out=through[t, :, 2 * size :])
        slope *= update[t]
        later = through[t] @ weights.T
        later += slope
    by_weights = states.reshape(-1, size).T @ through.reshape(-1, 3 * size)
    through[:, :, 2 * size :] = to_fresh
    return through, by_weights


class Adam(gru.Adam):
    """The same steps, without an array for each operation."""

    def update(self, slopes: dict[str, np.ndarray], scale: float = 1.0) -> None:
        self.count += 1
        length = float(np.sqrt(sum(float(np.vdot(s, s)) for s in slopes.values())))
        clip = min(1.0, 1.0 / max(length, 1e-9))
        # A plain float, so that arrays of 32 bits stay so.
        rate = float(self.rate * scale * (1 - 0.999**self.count) ** 0.5 / (1 - 0.9**self.count))
        for k, slope in slopes.items():
            mean, square = self.mean[k], self.square[k]
            slope = clip * slope
            step = 0.001 * slope
            step *= slope
            square *= 0.999
            square += step
            slope *= 0.1
            mean *= 0.9
            mean += slope
            np.sqrt(square, out=step)
            step += 1e-8
            np.divide(mean, step, out=step)
            step *= rate
            self.model[k] -= step
