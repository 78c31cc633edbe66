"""Interpolated Kneser-Ney character models (Chen and Goodman, 1999), stored as sorted arrays of n-gram hashes."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from creditroll.llm.arrays import look_up, mix64, factorize, sum_segments
from creditroll.llm.texts import (
    LETTER,
    MARK,
    decode_utf8,
    hash_ngrams,
    iter_slices,
    valid_window_mask,
)

# Below unigrams, every model backs off to the same uniform distribution over this many characters.
ALPHABET_SIZE = 1 << 16
_DISCOUNT_RANGE = (0.1, 0.9)
_SPACE = ord(" ")


class NgramLevel(NamedTuple):
    """One order of a model: ``P(c | context) = shares[context + c] + backoffs[context] * P(c | shorter context)``."""

    ngrams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray


class CharacterNgrams:
    """The n-gram ending at each character in a batch of texts, stored as row indices (``numbers``) into ``distinct``.

    Each text is normalised to lowercase words, each followed by one space. Digits and punctuation carry little
    information about the language, so they only act as word delimiters.
    """

    def __init__(self, texts: pa.Array, order: int) -> None:
        code_points, char_classes, offsets = decode_utf8(texts)
        self.has_letter = np.maximum.reduceat(char_classes, offsets[:-1]) == LETTER
        in_word = char_classes >= MARK
        keep_indices = np.flatnonzero(in_word | np.roll(in_word, 1))
        code_points = np.where(in_word, code_points, _SPACE)[keep_indices]
        offsets = np.searchsorted(keep_indices, offsets)

        code_points = np.insert(code_points, np.repeat(offsets[:-1], order - 1), _SPACE)
        offsets = offsets + np.arange(len(offsets)) * (order - 1)
        hashes, self.offsets = hash_ngrams(code_points, offsets, order)
        self.numbers, unique_indices = factorize(hashes)
        windows = sliding_window_view(np.pad(code_points, (0, order)), order)
        self.distinct = windows[
            np.flatnonzero(valid_window_mask(offsets, order))[unique_indices]
        ]


def fit_model(texts: pa.Array, order: int) -> list[NgramLevel]:
    """Fit the model's levels from unigrams up to ``order``. The texts must contain at least one letter."""
    chunks = (CharacterNgrams(texts[rows], order) for rows in iter_slices(texts))
    ngrams, counts = map(
        np.concatenate,
        zip(*[(chunk.distinct, np.bincount(chunk.numbers)) for chunk in chunks]),
    )
    levels = []
    for _ in range(order):
        hashes, first_indices, ngram_ids = np.unique(
            _hash_ngrams(ngrams), return_index=True, return_inverse=True
        )
        ngrams = ngrams[first_indices]
        counts = np.bincount(ngram_ids, counts)
        n_singletons = np.sum(counts == 1)
        n_doubletons = np.sum(counts == 2)
        discount = np.clip(
            n_singletons / max(n_singletons + 2 * n_doubletons, 1), *_DISCOUNT_RANGE
        )
        contexts, context_ids = np.unique(
            _hash_ngrams(ngrams[:, :-1]), return_inverse=True
        )
        totals = np.bincount(context_ids, counts)
        n_successors = np.bincount(context_ids)
        levels.append(
            NgramLevel(
                hashes,
                (counts - discount) / totals[context_ids],
                contexts,
                discount * n_successors / totals,
            )
        )
        # Lower orders use continuation counts: the number of distinct characters that precede each n-gram.
        ngrams, counts = ngrams[:, 1:], np.ones(len(ngrams))
    return levels[::-1]


def probabilities(model: Sequence[NgramLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the conditional probability of each row's last character given the preceding ones."""
    probs = np.full(len(ngrams), 1 / ALPHABET_SIZE)
    for length, level in enumerate(model, 1):
        discounted_probs = look_up(
            level.ngrams, level.shares, _hash_ngrams(ngrams[:, -length:]), 0.0
        )
        probs = (
            discounted_probs
            + look_up(
                level.contexts, level.backoffs, _hash_ngrams(ngrams[:, -length:-1]), 1.0
            )
            * probs
        )
    return probs


def cross_entropies(
    models: Sequence[Sequence[NgramLevel]], ngrams: CharacterNgrams
) -> np.ndarray:
    """Return the cross-entropy, in bits per character, of each text (rows) under each model (columns)."""
    model_bits = [-np.log2(probabilities(model, ngrams.distinct)) for model in models]
    totals = np.column_stack(
        [
            sum_segments(ngram_bits[ngrams.numbers], ngrams.offsets)
            for ngram_bits in model_bits
        ]
    )
    return totals / np.maximum(np.diff(ngrams.offsets), 1)[:, None]


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams @ (mix64(np.arange(ngrams.shape[1])) | np.uint64(1))).view(np.int64)
