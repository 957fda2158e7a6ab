"""Periodic runs: stretches of words that repeat with one period, as in broken or generated text.

A run is a stretch whose words equal those ``period`` places on, with the smallest such
period, that is long enough and can't be extended. Runs are found by internal pattern
matching. A text is cut into blocks of 8, 16, 32, ... words. A run of period p holds a
block of at most p words that occurs again p places on, so each block's next occurrences
in the window of its own length beside it are looked up: a range successor query over the
block's interval of the suffix array, answered by a wavelet tree. Occurrences in such a
window form a progression. Its first two members are candidates for the period, and so are
the distances between the borders of the two stretches with the progression's own period.
Every candidate is extended both ways by comparing blocks, from the longest down.

Many texts are worked on at once, their words numbered apart; a text longer than a slice is
taken whole. Only ASCII white space parts words. NULL and blank texts have no words and no
runs. Every row is treated alone, so repeated rows, ids and empty tables need no care.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from playmarts.llm.common import ship, slices

LEAST_WORDS = 24
LEAST_PERIODS = 3
#: The shortest blocks; runs have at least three times as many words.
LEAST_BLOCK = LEAST_WORDS // 3
SLICE_BYTES = 4 << 20
FOUND = "runs array<struct<start:long,length:long,period:long>>, collapsed string"


class Blocks:
    """Suffix array of a sequence, with the class of every block of 1, 2, 4, ... symbols.

    A class is numbered by where its suffixes begin in the suffix array. Suffixes are
    sorted by ever longer blocks until all differ; only those that don't yet are sorted again.
    """

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.order = np.argsort(symbols, kind="stable")
        self.classes = [self._begins(symbols[self.order], np.arange(n), np.empty(n, np.int64))]
        open_ = self._open(np.arange(n))
        while len(open_):
            last, size = self.classes[-1], 1 << len(self.classes) - 1
            at = self.order[open_]
            key = last[at] * (n + 1) + np.where(at + size < n, last[np.minimum(at + size, n - 1)] + 1, 0)
            by_key = np.argsort(key, kind="stable")
            self.order[open_] = at[by_key]
            self.classes.append(self._begins(key[by_key], open_, last.copy()))
            open_ = self._open(open_)

    def _begins(self, keys: np.ndarray, places: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """``classes`` with those of the suffixes at sorted ``places`` set to the place where their key begins."""
        new = np.r_[True, keys[1:] != keys[:-1]] if len(keys) else np.zeros(0, bool)
        classes[self.order[places]] = places[new][np.cumsum(new) - 1] if len(keys) else places
        return classes

    def _open(self, places: np.ndarray) -> np.ndarray:
        """The places whose suffixes share their class with others."""
        own = self.classes[-1][self.order[places]]
        same = own[1:] == own[:-1]
        return places[np.r_[same, False] | np.r_[False, same]] if len(places) else places

    def common(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """How many symbols from ``a`` and from ``b`` on, or before them if ``back``, are the same."""
        n, length = len(self.order), np.zeros(len(a), np.int64)
        for level in range(len(self.classes) - 1, -1, -1):
            size = 1 << level
            # Beyond the longest block one step may not be enough.
            for _ in range(1 if level < len(self.classes) - 1 else n // size + 1):
                i, j = (a - length - size, b - length - size) if back else (a + length, b + length)
                inside = (np.minimum(i, j) >= 0) & (np.maximum(i, j) + size <= n)
                same = inside & (self.classes[level][np.where(inside, i, 0)] == self.classes[level][np.where(inside, j, 0)])
                length += size * same
                if not same.any():
                    break
        return length


class WaveletTree:
    """Range successor queries over a sequence of numbers below ``2 ** bits``."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            one = (values >> bit & 1).astype(bool)
            self.levels.append((bit, np.r_[0, np.cumsum(~one)]))
            values = np.r_[values[~one], values[one]]

    def below(self, low: np.ndarray, high: np.ndarray, x: np.ndarray) -> np.ndarray:
        """How many numbers in places [low, high) are less than ``x``."""
        count = np.zeros(len(x), np.int64)
        for bit, zeros in self.levels:
            zl, zh, one = zeros[low], zeros[high], (x >> bit & 1).astype(bool)
            count += np.where(one, zh - zl, 0)
            low, high = np.where(one, zeros[-1] + low - zl, zl), np.where(one, zeros[-1] + high - zh, zh)
        return count

    def smallest(self, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The number with ``k`` smaller ones in places [low, high)."""
        found = np.zeros(len(k), np.int64)
        for bit, zeros in self.levels:
            zl, zh = zeros[low], zeros[high]
            one = k >= zh - zl
            k = np.where(one, k - (zh - zl), k)
            found |= one.astype(np.int64) << bit
            low, high = np.where(one, zeros[-1] + low - zl, zl), np.where(one, zeros[-1] + high - zh, zh)
        return found

    def successor(self, low: np.ndarray, high: np.ndarray, x: np.ndarray, none: int) -> np.ndarray:
        """The smallest number of at least ``x`` in places [low, high), or ``none``."""
        k = self.below(low, high, x)
        there = k < high - low
        found = np.full(len(x), none, np.int64)
        found[there] = self.smallest(low[there], high[there], k[there])
        return found


def periodic_runs(symbols: np.ndarray, least: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> np.ndarray:
    """(start, length, period) of all runs of a sequence, by start and then period.

    ``least`` is three times the shortest block or more, ``periods`` three or more.
    """
    n, none = len(symbols), np.zeros((0, 3), np.int64)
    blocks = Blocks(symbols)
    first = LEAST_BLOCK.bit_length() - 1
    if n < least or len(blocks.classes) <= first:
        return none
    # Suffixes whose first block occurs once are of no use: the tree holds the others, in the same order.
    begins = blocks.classes[first][blocks.order]
    again = np.r_[begins[1:] == begins[:-1], False]
    again[1:] |= again[:-1].copy()
    kept = np.r_[0, np.cumsum(again)]
    bits = n.bit_length()
    tree = WaveletTree(blocks.order[again], bits)

    starts, gaps = [], []
    for level in range(first, len(blocks.classes)):
        size = 1 << level
        classes = blocks.classes[level]
        at = np.arange(0, n - size + 1, size)
        low = classes[at]
        high = np.searchsorted(classes[blocks.order], low, "right")
        at, low, high = (x[high - low > 1] for x in (at, low, high))
        low, high = kept[low], kept[high]
        # The shortest blocks stand for all shorter periods too.
        window = at + (1 if level == first else size)
        one = tree.successor(low, high, window, n)
        inside = one < at + 2 * size
        at, low, high, one = (x[inside] for x in (at, low, high, one))
        two = tree.successor(low, high, one + 1, n)
        starts.append(at)
        gaps.append(one - at)
        inside = two < at + 2 * size
        at, one, two = (x[inside] for x in (at, one, two))
        step = two - one
        left = one - blocks.common(one, two, back=True) - at + blocks.common(at, at + step, back=True)
        right = one + blocks.common(one, two) - at - blocks.common(at, at + step)
        for gap in (two - at, left, right):
            starts.append(at[gap > 0])
            gaps.append(gap[gap > 0])
    start, gap = np.concatenate(starts), np.concatenate(gaps)
    start, gap = start[start + gap < n], gap[start + gap < n]
    begin = start - blocks.common(start, start + gap, back=True)
    length = start + gap + blocks.common(start, start + gap) - begin
    found = np.unique(np.stack([begin, length, gap], axis=1)[length >= np.maximum(least, periods * gap)], axis=0)
    # A stretch also repeats with multiples of its period.
    return found[np.r_[True, (found[1:, :2] != found[:-1, :2]).any(axis=1)]] if len(found) else none


def _numbered(texts: list[list[bytes]]) -> np.ndarray:
    """The words of all texts as numbers; no word of one text has the number of a word of another."""
    symbols, before = [np.zeros(0, np.int64)], 0
    for words in texts:
        last = dict(zip(words, range(before, before + len(words))))
        symbols.append(np.fromiter(map(last.__getitem__, words), np.int64, len(words)))
        before += len(words)
    return np.concatenate(symbols)


def with_periodic_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``runs``, an array of (start, length, period) in words, and the text ``collapsed``.

    The collapsed text keeps of every run the first period only. Its words are joined by one space.
    Columns of these names are replaced.
    """
    ship()
    rows = docs.drop(*{"runs", "collapsed"} - {text_col})
    own = rows.columns.index(text_col)
    schema = StructType(rows.schema.fields + StructType.fromDDL(FOUND).fields)

    def find(batches):
        for part in slices(batches, SLICE_BYTES):
            texts = [(t.as_py() or "").encode().split() for t in part.column(own)]
            ends = np.cumsum([0, *map(len, texts)])
            found = periodic_runs(_numbered(texts))
            owner = np.searchsorted(ends, found[:, 0], "right") - 1
            found[:, 0] -= ends[owner]
            offsets = np.searchsorted(owner, np.arange(len(texts) + 1))
            collapsed = []
            for words, a, b in zip(texts, offsets[:-1], offsets[1:]):
                if a < b:
                    kept = np.ones(len(words), bool)
                    for start, length, period in found[a:b]:
                        kept[start + period : start + length] = False
                    words = [words[i] for i in np.flatnonzero(kept)]
                collapsed.append(b" ".join(words).decode())
            fields = pa.StructArray.from_arrays([pa.array(c) for c in found.T], ["start", "length", "period"])
            runs = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), fields)
            yield pa.RecordBatch.from_arrays([*part.columns, runs, pa.array(collapsed, pa.string())], schema.names)

    return rows.mapInArrow(find, schema)
