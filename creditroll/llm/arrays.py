"""Small numpy idioms for the work inside a task: ragged arrays, runs, sliding windows and lookups."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several parts starts when they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element of parts laid end to end, the number of its part."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, concatenated."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each part as a double; 0 for an empty one."""
    filled = np.diff(offsets) > 0
    totals = np.zeros(len(filled))
    totals[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=np.float64)
    return totals


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first or differs from the one before it."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_offsets(opens: np.ndarray) -> np.ndarray:
    """The offsets of the runs that start wherever ``opens`` is true."""
    return np.append(np.flatnonzero(opens), len(opens))


def reduce_per_run(
    reducer: np.ufunc, values: np.ndarray, opens: np.ndarray
) -> np.ndarray:
    """For each element, the sum, minimum or maximum of the run that it lies in."""
    offsets = run_offsets(opens)
    return np.repeat(reducer.reduceat(values, offsets[:-1]), np.diff(offsets))


def restore_order(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Put values that were computed in sorted ``order`` back into the original one."""
    restored = np.empty_like(values)
    restored[order] = values
    return restored


def sliding_reduce(extreme: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The minimum or maximum of every window of ``width`` values, in a logarithmic number of passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = extreme(values[:-step], values[step:])
        covered += step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into evenly spread 64-bit ones, one to one. The constants are those of SplitMix64."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number from 0 for each value, shared by equal values, and for each number one position that has it."""
    encoded = (
        pa.array(values).dictionary_encode()
        if isinstance(values, np.ndarray)
        else values.dictionary_encode()
    )
    numbers = encoded.indices.to_numpy().astype(np.intp)
    examples = np.empty(len(encoded.dictionary), np.intp)
    examples[numbers] = np.arange(len(numbers))
    return numbers, examples


def look_up(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float
) -> np.ndarray:
    """The value of each wanted key, by binary search in ``keys``, which are sorted and not empty."""
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[places] == wanted, values[places], default)
