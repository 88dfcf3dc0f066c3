"""Prediction by partial matching: how likely a byte is after the bytes before it.

The contexts of the training texts form a trie, read backwards from the byte to predict.  A
byte is looked up after its longest context; where it was never seen there, the model escapes
to the next shorter one.  The chance to escape is that of one more new byte among as many
events as the context has distinct bytes (method C), and bytes that a longer context offers
are excluded from the shorter ones, as they would have been coded there.

Each level of the trie is a pair of sorted arrays, so millions of bytes are priced at once.
"""

from __future__ import annotations

import numpy as np

#: Bytes of context.  With the byte itself a window has six bytes.
ORDER = 5
#: Stand-ins outside UTF-8: before the start of a text, and for its end, which is predicted too.
PAD, END = 0xFE, 0xFF
#: Values that can follow a context: all but ``PAD``.
ALPHABET = 255


def windows(data: np.ndarray) -> np.ndarray:
    """Each byte from the sixth on with the five before it, the oldest in the highest place."""
    packed = data[: len(data) - ORDER].astype(np.uint64)
    for i in range(1, ORDER + 1):
        packed <<= np.uint64(8)
        packed |= data[i : len(data) - ORDER + i]
    return packed


def turned(window: np.ndarray) -> np.ndarray:
    """Windows with their context reversed, so that ones with the same last bytes lie together.

    Turning twice gives the window back.
    """
    out = window & np.uint64(255)
    for i in range(1, ORDER + 1):
        out |= (window >> np.uint64(8 * i) & np.uint64(255)) << np.uint64(8 * (ORDER + 1 - i))
    return out


def at_order(turned_windows: np.ndarray, order: int) -> np.ndarray:
    """The windows cut to the nearest ``order`` bytes of context."""
    return turned_windows >> np.uint64(8 * (ORDER + 1 - order)) << np.uint64(8) | turned_windows & np.uint64(255)


def tally(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts of equal keys; the keys come back sorted."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order], first)


class Level:
    """The contexts of one length: which bytes followed each, and how often."""

    def __init__(self, pairs: np.ndarray, counts: np.ndarray, shorter: Level | None):
        """``pairs`` are contexts with the byte after them, sorted and without repeats."""
        seen = counts > 0
        self.pairs, self.counts = pairs[seen], counts[seen]
        context = self.pairs >> np.uint64(8)
        first = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]])) if len(context) else np.zeros(0, int)
        self.contexts = context[first]
        self.total = np.add.reduceat(self.counts, first) if len(first) else np.zeros(0, np.int64)
        self.distinct = np.diff(np.append(first, len(context)))
        #: What the same bytes add up to in the shorter context, where they are excluded.
        self.excluded = np.zeros(len(first), np.int64)
        if shorter and len(first):
            cut = self.pairs >> np.uint64(16) << np.uint64(8) | self.pairs & np.uint64(255)
            self.excluded = np.add.reduceat(shorter.count(cut), first)

    def count(self, pairs: np.ndarray) -> np.ndarray:
        return _find(self.pairs, self.counts, pairs)

    def about(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Events, distinct bytes and excluded events of each context; zeros for unseen ones."""
        return tuple(_find(self.contexts, values, contexts) for values in (self.total, self.distinct, self.excluded))


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def levels(keys: np.ndarray, counts: np.ndarray, orders: range, below: list[Level]) -> list[Level]:
    """Add the levels of ``orders`` to the shorter ones, from turned windows or their cut forms."""
    out = list(below)
    for order in orders:
        out.append(Level(*tally(at_order(keys, order), counts), out[-1] if out else None))
    return out


def log_chances(keys: np.ndarray, trie: list[Level]) -> np.ndarray:
    """log10 of the chance of each turned window's byte after its context."""
    out = np.zeros(len(keys))
    coded = np.zeros(len(keys), bool)
    excluded = distinct_above = np.zeros(len(keys), np.int64)
    with np.errstate(divide="ignore", invalid="ignore"):
        for order in range(len(trie) - 1, -1, -1):
            pairs = at_order(keys, order)
            total, distinct, next_excluded = trie[order].about(pairs >> np.uint64(8))
            new = distinct - distinct_above
            events = total - excluded + new
            count = trie[order].count(pairs)
            here = ~coded & (count > 0)
            out[here] += np.log10(count[here] / events[here])
            coded |= here
            escapes = ~coded & (new > 0)
            out[escapes] += np.log10(new[escapes] / events[escapes])
            excluded, distinct_above = next_excluded, distinct
    out[~coded] -= np.log10(ALPHABET - distinct_above[~coded])
    return out
