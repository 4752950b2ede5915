"""A log-bilinear model of the next word's class, trained with noise-contrastive estimation.

The two words before a place and the mean of the 32 before it, each weighted by dimension, add up to a
prediction; its inner product with a class's vector, plus the class's bias, is the class's log weight.
Training only tells true classes from a few drawn at random, so it needs no sum over all classes.
Scoring takes that sum, in batched matrix products, so that the probabilities of all classes add up to 1.
"""

from __future__ import annotations

import numpy as np

DIMENSIONS = 16
FAR_WORDS = 32
BLOCK_WORDS = 2048
NOISE = 64
RATE = 0.1


class LogBilinear:
    """Vectors of the classes as context (the last one stands before a text) and as outcome."""

    def __init__(self, shares: np.ndarray, packed: np.ndarray | None = None):
        """``shares`` are the classes' shares of all words; ``packed`` are the parameters of a trained model."""
        self.classes = len(shares)
        self.log_shares = np.log(shares)
        shapes = [(self.classes + 1, DIMENSIONS), (self.classes, DIMENSIONS), (self.classes,), (3, DIMENSIONS)]
        if packed is None:
            context = np.random.default_rng(7).normal(0, 0.1, shapes[0])
            places = np.repeat([[0.3], [0.3], [1.0]], DIMENSIONS, axis=1)
            packed = np.concatenate([context.ravel(), np.zeros(self.classes * DIMENSIONS), self.log_shares, places.ravel()])
        parts = np.split(packed.astype(np.float32), np.cumsum([np.prod(s) for s in shapes])[:-1])
        self.parameters = [p.reshape(s) for p, s in zip(parts, shapes)]
        self.squares = [np.full(s, 1e-3, np.float32) for s in shapes]

    def packed(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.parameters])

    def contexts(self, ids: np.ndarray, begins: np.ndarray, at: np.ndarray):
        """What is known before each of the places ``at`` (ascending) of texts laid end to end.

        ``begins`` has the place where each word's text starts. Returns the classes of the two words
        before, the first place and the number of the words averaged, their mean, and the prediction.
        """
        context, _, _, places = self.parameters
        start = begins[at]
        before = [np.where(at - k >= start, ids[np.maximum(at - k, 0)], self.classes) for k in (1, 2)]
        low = np.maximum(start, at - FAR_WORDS)
        first = low[0]
        sums = np.zeros((at[-1] - first + 1, DIMENSIONS), np.float32)
        np.cumsum(context[ids[first : at[-1]]], axis=0, out=sums[1:])
        number = np.maximum(at - low, 1)[:, None].astype(np.float32)
        mean = (sums[at - first] - sums[low - first]) / number
        return before, low, number, mean, context[before[0]] * places[0] + context[before[1]] * places[1] + mean * places[2]

    def learn(self, ids: np.ndarray, begins: np.ndarray, random: np.random.Generator) -> None:
        """One pass of gradient steps, a step for each block of words. Every word is predicted once."""
        chances = np.exp(self.log_shares)
        ladder = np.cumsum(chances) / chances.sum()
        for a in range(0, len(ids), BLOCK_WORDS):
            drawn = np.minimum(np.searchsorted(ladder, random.random(NOISE)), self.classes - 1)
            self._step(ids, begins, np.arange(a, min(a + BLOCK_WORDS, len(ids))), drawn)

    def _step(self, ids: np.ndarray, begins: np.ndarray, at: np.ndarray, drawn: np.ndarray) -> None:
        context, outcome, bias, places = self.parameters
        (one, two), low, number, mean, guess = self.contexts(ids, begins, at)
        true = ids[at]
        expected = (np.log(NOISE) + self.log_shares).astype(np.float32)
        # How far each is from being told apart: true classes towards 1, drawn ones towards 0.
        up = 1 / (1 + np.exp((guess * outcome[true]).sum(axis=1) + bias[true] - expected[true]))
        down = -1 / (1 + np.exp(expected[drawn] - guess @ outcome[drawn].T - bias[drawn]))
        back = down @ outcome[drawn] + up[:, None] * outcome[true]
        towards = np.stack([np.bincount(true, g, self.classes) for g in (up[:, None] * guess).T], axis=1)
        np.add.at(towards, drawn, down.T @ guess)
        biases = np.bincount(true, up, self.classes) + np.bincount(drawn, down.sum(axis=0), self.classes)
        # Each averaged word gets its share: added where its window opens, taken off where it closes.
        first = low[0]
        share = back * places[2] / number
        spread = np.zeros((at[-1] - first + 1, DIMENSIONS), np.float32)
        np.add.at(spread, low - first, share)
        spread[at - first] -= share
        spread = np.cumsum(spread, axis=0)[:-1]
        met = np.concatenate([ids[first : at[-1]], one, two])
        gains = np.concatenate([spread, back * places[0], back * places[1]])
        words = np.stack([np.bincount(met, g, self.classes + 1) for g in gains.T], axis=1)
        weights = np.stack([(back * context[one]).sum(0), (back * context[two]).sum(0), (back * mean).sum(0)])
        for value, seen, slope in zip(self.parameters, self.squares, (words, towards, biases, weights)):
            seen += slope * slope
            value += RATE * slope / np.sqrt(seen)

    def log_chances(self, ids: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Natural log of the probability of every word's class, given the words before it in its text."""
        _, outcome, bias, _ = self.parameters
        weights = np.vstack([outcome.T, bias])
        ones = np.ones(self.classes, np.float32)
        found = np.empty(len(ids))
        for a in range(0, len(ids), BLOCK_WORDS):
            at = np.arange(a, min(a + BLOCK_WORDS, len(ids)))
            guess = self.contexts(ids, begins, at)[-1]
            logits = np.hstack([guess, np.ones((len(at), 1), np.float32)]) @ weights
            own = logits[at - a, ids[at]]
            top = logits.max()
            np.exp(logits - top, out=logits)
            found[at] = own - top - np.log(logits @ ones)
        return found
