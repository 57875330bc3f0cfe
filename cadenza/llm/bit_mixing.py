"""Spelling of words, bit by bit, by logistic mixing of hashed contexts.

The bits of each next byte are predicted from the last one, two and three
bytes and from the whole word so far. Every context, hashed together with the
bits already known, has a slot that counts ones and zeros. The predictions are
added in the logistic domain; the weights depend on how many contexts have been
seen before, and learn online from each bit's error.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

ORDERS = (1, 2, 3, 99)
#: Slots of a context grow with the vocabulary between these powers of two; at most, a model takes 16 MB.
LEAST_BITS, MOST_BITS = 16, 20
#: Longer words are spelled in spans of so many bytes.
SPAN = 32
END = b"\n"
RATE, PASSES = 0.02, 3
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def spans_of(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of bytes, their lengths and their words' numbers; longest first. Each word ends with a mark."""
    owner, texts = [], []
    for i, word in enumerate(words):
        word += END
        for a in range(0, len(word), SPAN):
            owner.append(i)
            texts.append(word[a : a + SPAN])
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    order = np.argsort(-sizes, kind="stable")
    table = np.frombuffer(b"".join(t.ljust(SPAN, b"\0") for t in texts), np.uint8).reshape(-1, SPAN)
    return table[order], sizes[order], np.array(owner, np.int64)[order]


def bits_of(table: np.ndarray, sizes: np.ndarray, slot_bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every bit of every place: how many rows still have it, the bit, and each context's slot among ``2 ** slot_bits``."""
    before = np.zeros((len(table), len(ORDERS)), np.uint64)
    for i in range(SPAN):
        alive = int(np.searchsorted(-sizes, -i, "left"))
        if not alive:
            return
        for k, order in enumerate(ORDERS):
            own = np.full(alive, k + 1, np.uint64)
            for j in range(max(0, i - order), i):
                own = (own + table[:alive, j]) * FACTOR if order < 99 else own
            before[:alive, k] = own if order < 99 else before[:alive, k]
        if i:
            before[:alive, -1] = (before[:alive, -1] + table[:alive, i - 1] + np.uint64(7)) * FACTOR
        node = np.ones(alive, np.uint64)
        for b in range(7, -1, -1):
            bit = (table[:alive, i] >> b) & 1
            slots = ((before[:alive] + node[:, None]) * FACTOR) >> np.uint64(64 - slot_bits)
            yield alive, bit, slots.astype(np.int64)
            node = node * np.uint64(2) + bit


def count_bits(words: list[bytes], counts: np.ndarray) -> None:
    """Add the bits of some words to ``counts``, an array of contexts, slots and the two bits."""
    table, sizes, _ = spans_of(words)
    for _, bit, slots in bits_of(table, sizes, slot_bits_of(counts)):
        for k in range(len(ORDERS)):
            np.add.at(counts[k].reshape(-1), slots[:, k] * 2 + bit, np.float32(1))


def no_counts(vocabulary: int) -> np.ndarray:
    """Counts for a vocabulary of so many words: one slot a context for every four of them."""
    bits = min(MOST_BITS, max(LEAST_BITS, (vocabulary // 4).bit_length()))
    return np.zeros((len(ORDERS), 1 << bits, 2), np.float32)


def slot_bits_of(table: np.ndarray) -> int:
    return table.shape[1].bit_length() - 1


def mix(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The chance of a one."""
    return np.clip(1 / (1 + np.exp(-np.einsum("ij,ij->i", inputs, weights))), 1e-5, 1 - 1e-5)


@dataclass
class Speller:
    #: In the logistic domain, what each slot predicts; zero only where it has seen nothing.
    stretched: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> Speller:
        """Predictions from counts; all contexts weigh the same."""
        ones, total = counts[:, :, 1], counts.sum(axis=2)
        chance = (ones + 0.2) / (total + 0.4)
        stretched = np.log(chance / (1 - chance)).astype(np.float32)
        stretched[(stretched == 0) & (total > 0)] = 1e-30
        return cls(stretched, np.full((len(ORDERS) + 1, len(ORDERS)), 1 / len(ORDERS)))

    def refined(self, words: list[bytes]) -> Speller:
        """The same predictions with weights that have learnt online from the bits of ``words``.

        These should be words that the counts leave out, so that the weights
        learn how far each context can be trusted with new words.
        """
        weights = self.weights.copy()
        for part in range(0, len(words), 2_000):
            table, sizes, _ = spans_of(words[part : part + 2_000])
            for _, bit, slots in bits_of(table, sizes, slot_bits_of(self.stretched)):
                inputs, gate = self.inputs(slots)
                chosen = np.eye(len(weights))[gate]
                size = np.maximum(1, chosen.sum(axis=0))[:, None]
                for _ in range(PASSES):
                    weights += RATE * chosen.T @ ((bit - mix(inputs, weights[gate]))[:, None] * inputs) / size
        return replace(self, weights=weights)

    def inputs(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What each context predicts, and how many have seen the bit before: the gate that chooses the weights."""
        inputs = self.stretched[np.arange(len(ORDERS)), slots]
        return inputs, np.count_nonzero(inputs, axis=1)

    def log_chance(self, words: list[bytes]) -> np.ndarray:
        """The log10 probability of spelling each word."""
        table, sizes, owner = spans_of(words)
        total = np.zeros(len(table))
        for alive, bit, slots in bits_of(table, sizes, slot_bits_of(self.stretched)):
            inputs, gate = self.inputs(slots)
            chance = mix(inputs, self.weights[gate])
            total[:alive] += np.log10(np.where(bit == 1, chance, 1 - chance))
        return np.bincount(owner, total, len(words))
