"""Utilities for converting batches of UTF-8 texts to flat arrays of bytes, code points or token hashes."""

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from creditroll.llm.arrays import changes, mix64, lengths_to_offsets, run_offsets

# Process texts in slices of roughly this size so that temporary arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18

SPACE, SYMBOL, DIGIT, MARK, LETTER = range(5)
# Maps the first letter of each Unicode general category to a character class.
_CHARACTER_CLASSES = {
    "C": SPACE,
    "L": LETTER,
    "M": MARK,
    "N": DIGIT,
    "P": SYMBOL,
    "S": SYMBOL,
    "Z": SPACE,
}

# Odd base for polynomial hashing modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null binary values, and the offsets of the values."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array in which each value holds the bytes of the rows between two consecutive offsets."""
    values = np.ascontiguousarray(values)
    byte_offsets = (
        offsets.astype(np.int64) * values.itemsize * int(np.prod(values.shape[1:]))
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.reshape(-1))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over consecutive slices of about ``size`` bytes. Texts are never split, so a slice may be larger."""
    bounds = run_offsets(changes(raw_bytes(texts)[1][:-1] // size)).tolist()
    return map(slice, bounds, bounds[1:])


class Characters(NamedTuple):
    """Concatenated lowercase texts, each terminated by a newline."""

    codes: np.ndarray
    kinds: np.ndarray
    offsets: np.ndarray


def decode_utf8(texts: pa.Array) -> Characters:
    """Decode binary texts. Invalid UTF-8 bytes become replacement characters."""
    decoded = [text.decode("utf-8", "replace") + "\n" for text in texts.to_pylist()]
    codes = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4").astype(np.intp)
    lower_case, char_classes = _unicode_tables()
    return Characters(
        lower_case[codes],
        char_classes[codes],
        lengths_to_offsets([len(text) for text in decoded]),
    )


def hash_tokens(
    texts: pa.Array, symbols: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return a case-insensitive 64-bit hash of each token, and the offsets of each text's tokens.

    A token is a run of letters and digits. If ``symbols`` is set, runs of other visible characters are tokens too.
    """
    codes, char_classes, offsets = decode_utf8(texts)
    starts = np.flatnonzero(changes(np.minimum(char_classes, DIGIT)))
    powers, inverse_powers = _hash_power_tables(max(len(codes).bit_length(), 20))
    shifted_hashes = np.add.reduceat(codes * powers[: len(codes)], starts)
    token_indices = np.flatnonzero(
        char_classes[starts] >= (SYMBOL if symbols else DIGIT)
    )
    starts = starts[token_indices]
    return mix64(
        shifted_hashes[token_indices] * inverse_powers[starts]
    ), np.searchsorted(starts, offsets)


def hash_ngrams(
    tokens: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of every n-gram of ``length`` tokens within a text, and the offsets of each text's n-grams."""
    is_valid = valid_window_mask(offsets, length)
    hashes = rolling_hashes(tokens, length)
    return hashes[is_valid[: len(hashes)]], lengths_to_offsets(
        np.maximum(np.diff(offsets) - length + 1, 0)
    )


def valid_window_mask(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the start positions at which a window of ``length`` elements fits within one segment."""
    sizes = np.diff(offsets)
    n_windows = np.maximum(sizes - length + 1, 0)
    return np.repeat(
        np.tile([True, False], len(sizes)),
        np.column_stack([n_windows, sizes - n_windows]).ravel(),
    )


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of every window of ``width`` values in O(log width) passes."""
    values = values.astype(np.uint64, copy=False)
    hashes, current_width = values, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-current_width] * np.uint64(pow(HASH_BASE, current_width, 1 << 64))
            + hashes[current_width:]
        )
        current_width *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(HASH_BASE) + values[current_width:]
            current_width += 1
    return hashes


@lru_cache(maxsize=1)
def _hash_power_tables(bits: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.cumprod(np.full(1 << bits, base, np.uint64))
        for base in (HASH_BASE, pow(HASH_BASE, -1, 1 << 64))
    )


@cache
def _unicode_tables() -> tuple[np.ndarray, np.ndarray]:
    codes = range(sys.maxunicode + 1)
    char_classes = np.fromiter(
        (_CHARACTER_CLASSES[unicodedata.category(chr(code))[0]] for code in codes),
        np.uint8,
    )
    lower_case = np.arange(len(codes), dtype=np.uint64)
    letters = np.flatnonzero(char_classes == LETTER)
    lower_case[letters] = [ord(chr(code).lower()[0]) for code in letters.tolist()]
    return lower_case, char_classes
