"""Words and fixed-length windows of many texts at once, as numpy arrays.

Texts are laid end to end in one buffer, so the cost is per byte, not per text.  A window
is named by a 64-bit number built by doubling: the name of 2n tokens is made from the names
of its two halves.  Equal windows always get equal names; different ones share a name with
a chance of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: The ASCII white space that separates words: space, and tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers; a bijection, so distinct numbers stay distinct."""
    x = x ^ (x >> np.uint64(30))
    x *= _MIX[0]
    x ^= x >> np.uint64(27)
    x *= _MIX[1]
    x ^= x >> np.uint64(31)
    return x


def texts_of(column: pa.Array) -> list[bytes]:
    """A text column as UTF-8 bytes; null is empty."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def slices(batch: pa.RecordBatch, text: str, size: int = 1 << 18) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut a batch into runs of rows holding about ``size`` bytes of text, to bound memory."""
    texts = texts_of(batch.column(text))
    start = held = 0
    for i, t in enumerate(texts):
        held += len(t)
        if held >= size or i == len(texts) - 1:
            yield batch.slice(start, i + 1 - start), texts[start : i + 1]
            start, held = i + 1, 0


class Words:
    """The words of some texts: where each starts and ends in ``data``, and each text's first word."""

    def __init__(self, texts: list[bytes], lower: bool = False):
        joined = b" ".join([*texts, b""])
        self.data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
        edges = np.flatnonzero(np.diff(SPACE[self.data].view(np.int8), prepend=1, append=1))
        self.starts, self.ends = edges[::2], edges[1::2]
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        #: Words of text i: first[i] up to first[i + 1].
        self.first = np.searchsorted(self.starts, begins)

    def names(self) -> np.ndarray:
        """A 64-bit number for each word's bytes."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        lengths = self.ends - self.starts
        powers = np.cumprod(np.full(int(lengths.max()) + 1, _ODD), dtype=np.uint64)
        held = ~SPACE[self.data]
        place = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        values = mix(np.arange(1, 257, dtype=np.uint64))[self.data[held]] * powers[place]
        return mix(np.add.reduceat(values, np.cumsum(lengths) - lengths) + lengths.astype(np.uint64))


def window_names(tokens: np.ndarray, length: int) -> np.ndarray:
    """A number for every run of ``length`` tokens, by the run's first token."""
    if len(tokens) < length:
        return np.zeros(0, np.uint64)
    names, span = tokens.astype(np.uint64), 1
    while span < length:
        step = min(span, length - span)
        names = mix(names[: len(names) - step] * _ODD + names[step:])
        span += step
    return names


def names_at(grams: np.ndarray, gram: int, length: int, at: np.ndarray) -> np.ndarray:
    """``window_names(tokens, length)[at]``, refined from the names of ``gram`` tokens (a power of two).

    Each round combines a window's name with the name at a later offset, only where asked for.
    """
    if length == gram:
        return grams[at]
    half = 1 << (length - 1).bit_length() - 1
    return mix(names_at(grams, gram, half, at) * _ODD + names_at(grams, gram, half, at + length - half))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[: len(values) - step], values[step:])
        span += step
    return values


def inside(first: np.ndarray, length: int, total: int) -> np.ndarray:
    """Marks the window starts whose window stays within one text."""
    count = max(0, total - length + 1)
    step = np.zeros(total + 1, np.int64)
    fits = np.diff(first) >= length
    np.add.at(step, first[:-1][fits], 1)
    np.add.at(step, first[1:][fits] - length + 1, -1)
    return np.cumsum(step)[:count] > 0


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """Consecutive runs of ``values`` as one list per row."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))
