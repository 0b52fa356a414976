"""Texts of an Arrow batch as one flat byte array, and hashed words over it.

The operators of this package read whole texts. Looping over words in Python
would cost microseconds each, so a batch's texts are laid end to end and cut,
hashed and counted with numpy. Words are the runs of bytes other than ASCII
white space, with A-Z lower-cased; a null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; temporaries take about 40 times as much.
SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = 0xD6E8FEB86659FD93  # odd, so it has an inverse modulo 2**64
_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash's step and of its inverse."""
    if len(_powers.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _STEP), ("down", pow(_STEP, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with at most ``limit`` bytes of text each; a longer text is a part of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and where each text starts (with the total at the end)."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def lower(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each text's first word (with the total at the end)."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = ~inside
    last[1:] &= inside[:-1]
    last[0] = False
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    edge = edge[inside[edge] & inside[edge - 1]]  # a word ends and another starts where two texts meet
    first[edge] = last[edge] = True
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last), np.searchsorted(starts, offsets)


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums from which ``span_hashes`` takes the hash of any span."""
    up, _ = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans; equal bytes give equal hashes wherever they stand."""
    _, down = powers(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def words(texts: pa.Array, longest: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the index of each text's first word (with the total at the end).

    With ``longest``, words are cut to that many bytes first.
    """
    data, offsets = flat(texts)
    data = lower(data)
    starts, ends, first = word_spans(data, offsets)
    if longest:
        ends = np.minimum(ends, starts + longest)
    return span_hashes(prefix_sums(data), starts, ends), first


def text_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each text; 0 for a text without any."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return total[first[1:]] - total[first[:-1]]


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words of one text; fewer words are one run, no words none."""
    if len(words) < length:
        length = len(words)
    if not length:
        return words
    out = words[: len(words) - length + 1].copy()
    for i in range(1, length):
        out = out * np.uint64(0x9FB21C651E98DF25) + words[i : len(words) - length + 1 + i]
    return mix(out)
