"""Document fingerprints by content-defined chunking.

A rolling gear hash over a text's bytes proposes where to cut it, so that the cuts
move with the text: an insertion changes only the chunks around it. Cuts are
normalised: below the normal size only rare hash values cut, above it common
ones, which keeps chunk sizes close together. A fingerprint is the set of chunk
digests, each weighted by the bytes it covers, and the containment of one text in
another is the share of its weight that the other has too.

NULL counts as the empty text. Equal texts have equal fingerprints; the empty
text's is the empty string, contained fully in itself and not at all in others.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from playmarts.llm.common import ship

MIN_CHUNK, NORMAL_CHUNK, MAX_CHUNK = 8, 24, 256
#: A hash below the first cuts a chunk of any size, one below the second only a chunk of normal size.
RARE, COMMON = np.uint32(1 << 25), np.uint32(1 << 28)
GEAR_BYTES = 32
GEAR = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)
BLOCK = 1 << 20
ENTRY = np.dtype([("digest", "<u4"), ("weight", "<u4")])


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash at every byte: h = 2 h' + gear(byte), modulo 2^32, so 32 bytes count.

    Sums over 1, 2, 4, 8 and 16 bytes double into the next, which takes five steps
    over the whole array in place of one per byte.
    """
    h = GEAR[data]
    width = 1
    while width < GEAR_BYTES:
        h[width:] += h[:-width] << np.uint32(width)
        width *= 2
    return h


def cuts(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end."""
    raw, ends, start = np.frombuffer(data, np.uint8), [], 0
    for begin in range(0, len(raw), BLOCK):
        lead = min(begin, GEAR_BYTES - 1)
        h = gear_hashes(raw[begin - lead : begin + BLOCK])[lead:]
        places = np.flatnonzero(h < COMMON)
        for end, rare in zip((places + begin + 1).tolist(), (h[places] < RARE).tolist()):
            while end - start > MAX_CHUNK:
                start += MAX_CHUNK
                ends.append(start)
            if end - start >= (MIN_CHUNK if rare else NORMAL_CHUNK):
                start = end
                ends.append(end)
    while len(raw) > start:
        start = min(start + MAX_CHUNK, len(raw))
        ends.append(start)
    return ends


def fingerprint_of(text: str | None) -> str:
    """The fingerprint of one text: its sorted digests and weights in base64."""
    data, weights, start = (text or "").encode(), {}, 0
    for end in cuts(data):
        digest = xxhash.xxh32_intdigest(data[start:end])
        weights[digest] = weights.get(digest, 0) + end - start
        start = end
    entries = np.array(sorted(weights.items()), ENTRY) if weights else np.zeros(0, ENTRY)
    return base64.b64encode(entries.tobytes()).decode()


def weights_of(fingerprint: str) -> dict[int, int]:
    entries = np.frombuffer(base64.b64decode(fingerprint), ENTRY)
    return dict(zip(entries["digest"].tolist(), entries["weight"].tolist()))


def containment_of(one: str, other: str) -> float:
    """The share, 0 to 1, of the first fingerprint's weight that the second has too."""
    if one == other:
        return 1.0
    a, b = weights_of(one), weights_of(other)
    return sum(min(a[d], b[d]) for d in a.keys() & b.keys()) / max(sum(a.values()), 1)


def fingerprint(text: Column) -> Column:
    """The fingerprints of a text column."""
    ship()

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(fingerprint_of)

    return of(text)


def containment(one: Column, other: Column) -> Column:
    """How much of the first column's documents the second's contain, from their fingerprints alone."""
    ship()

    @F.pandas_udf("double")
    def of(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([containment_of(x or "", y or "") for x, y in zip(a, b)], dtype="float64")

    return of(one, other)
