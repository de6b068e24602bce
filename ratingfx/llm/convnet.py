"""A small convolutional classifier of symbol sequences, trained and run in numpy.

Each position has a few symbols whose embeddings are added up. Filters of several
widths slide over the positions, each keeps its highest response, and a logistic
layer weighs these.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import numpy as np


def pack(sequences: list[np.ndarray], gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequences ``[length, symbols]`` one after the other, with ``gap`` empty positions behind each.

    Also returns the first position of each, and the end of the positions where a
    filter may begin; an empty sequence has one such position.
    """
    width = sequences[0].shape[1]
    blank = np.zeros((gap + 1, width), dtype=np.int32)
    lengths = np.array([len(s) for s in sequences])
    starts = np.concatenate(([0], np.cumsum(lengths + gap + 1)[:-1]))
    return np.concatenate([x for s in sequences for x in (s, blank)]), starts, starts + np.maximum(lengths, 1)


@dataclass
class ConvNet:
    """Parameters of the classifier; symbol 0 stands for an empty position."""

    symbols: int
    size: int = 16
    filters: int = 12
    widths: tuple[int, ...] = (1, 2, 3)
    seed: int = 7
    table: np.ndarray = field(init=False)
    kernels: list[np.ndarray] = field(init=False)
    offsets: list[np.ndarray] = field(init=False)
    weights: np.ndarray = field(init=False)
    bias: float = field(init=False, default=0.0)

    def __post_init__(self):
        rng = np.random.default_rng(self.seed)
        self.table = rng.normal(0, 0.1, (self.symbols, self.size)).astype(np.float32)
        self.table[0] = 0
        self.kernels = [rng.normal(0, 1 / np.sqrt(w * self.size), (w * self.size, self.filters)).astype(np.float32)
                        for w in self.widths]
        self.offsets = [np.zeros(self.filters, dtype=np.float32) for _ in self.widths]
        self.weights = rng.normal(0, 0.3, self.filters * len(self.widths)).astype(np.float32)

    def parameters(self) -> np.ndarray:
        """All parameters in one row of numbers, as ``with_parameters`` takes them."""
        return np.concatenate([p.ravel() for p in (self.table, *self.kernels, *self.offsets, self.weights)] + [[self.bias]])

    def with_parameters(self, values: np.ndarray) -> ConvNet:
        """A network of the same shape with other parameters."""
        other, at = replace(self), 0
        for p in (other.table, *other.kernels, *other.offsets, other.weights):
            p[...] = values[at : at + p.size].reshape(p.shape)
            at += p.size
        other.bias = float(values[at])
        return other

    def _windows(self, ids: np.ndarray) -> list[np.ndarray]:
        vectors = self.table[ids[:, 0]]
        for column in ids.T[1:]:
            vectors += self.table[column]
        flat = np.concatenate((vectors.ravel(), np.zeros(max(self.widths) * self.size, dtype=np.float32)))
        return [np.lib.stride_tricks.as_strided(flat, (len(ids), w * self.size), (4 * self.size, 4)) for w in self.widths]

    def scores(self, sequences: list[np.ndarray]) -> np.ndarray:
        """The log odds of each sequence."""
        ids, starts, ends = pack(sequences, max(self.widths) - 1)
        edges = np.stack([starts, ends], axis=1).ravel()
        best = [np.maximum.reduceat(w @ k, edges, axis=0)[::2] + b
                for w, k, b in zip(self._windows(ids), self.kernels, self.offsets)]
        return np.maximum(np.concatenate(best, axis=1), 0) @ self.weights + self.bias

    def fit(self, sequences: list[np.ndarray], labels: np.ndarray, epochs: int = 8, batch: int = 32,
            rate: float = 0.01) -> ConvNet:
        """Minimise the logistic loss, both classes weighing the same, by adaptive gradient steps."""
        rng = np.random.default_rng(self.seed)
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
        dense = [*self.kernels, *self.offsets, self.weights]
        seen = [np.full_like(p, 1e-6) for p in dense]
        seen_rows, seen_bias = np.full(self.symbols, 1e-6, dtype=np.float32), 1e-6
        for _ in range(epochs):
            order = rng.permutation(len(sequences))
            for first in range(0, len(order), batch):
                chosen = order[first : first + batch]
                ids, starts, ends = pack([sequences[i] for i in chosen], max(self.widths) - 1)
                windows = self._windows(ids)
                places, values = [], []
                for w, k, b in zip(windows, self.kernels, self.offsets):
                    response = w @ k
                    at = np.stack([s + response[s:e].argmax(axis=0) for s, e in zip(starts, ends)])
                    places.append(at)
                    values.append(np.take_along_axis(response, at, axis=0) + b)
                top = np.concatenate(values, axis=1)
                active = np.maximum(top, 0)
                odds = np.clip(active @ self.weights + self.bias, -30, 30)
                error = weight[chosen] * (1 / (1 + np.exp(-odds)) - labels[chosen]) / len(chosen)
                back = (error[:, None] * self.weights * (top > 0)).astype(np.float32)
                gradients, rows, moves = [], [], []
                for n, (w, k, at, width) in enumerate(zip(windows, self.kernels, places, self.widths)):
                    part = back[:, n * self.filters : (n + 1) * self.filters]
                    gradients.append(np.einsum("if,ifk->kf", part, w[at]))
                    spread = (part[:, :, None] * k.T[None]).reshape(*part.shape, width, self.size)
                    for step in range(width):
                        for column in ids[np.minimum(at + step, len(ids) - 1)].transpose(2, 0, 1):
                            rows.append(column.ravel())
                            moves.append(spread[:, :, step].reshape(-1, self.size))
                gradients += [back[:, n * self.filters : (n + 1) * self.filters].sum(axis=0) for n in range(len(self.widths))]
                gradients.append(active.T @ error.astype(np.float32))
                for p, g, s in zip(dense, gradients, seen):
                    s += g * g
                    p -= rate * g / np.sqrt(s)
                seen_bias += float(error.sum()) ** 2
                self.bias -= rate * float(error.sum()) / np.sqrt(seen_bias)
                touched, which = np.unique(np.concatenate(rows), return_inverse=True)
                total = np.zeros((len(touched), self.size), dtype=np.float32)
                np.add.at(total, which, np.concatenate(moves))
                seen_rows[touched] += (total * total).mean(axis=1)
                self.table[touched] -= rate * total / np.sqrt(seen_rows[touched])[:, None]
                self.table[0] = 0
        return self


def best_cut(odds: np.ndarray, labels: np.ndarray) -> float:
    """The log odds that separate the labels with the highest F1, in the middle of the gap there."""
    order = np.argsort(-odds)
    hits = np.cumsum(labels[order] == 1)
    f1 = 2 * hits / (np.arange(1, len(odds) + 1) + max(1, int((labels == 1).sum())))
    last = int(f1.argmax())
    below = odds[order[last + 1]] if last + 1 < len(odds) else odds[order[last]] - 1
    return float((odds[order[last]] + below) / 2)
