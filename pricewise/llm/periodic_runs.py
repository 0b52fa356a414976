"""Periodic runs: stretches of a text in which the same few words come round again and again.

A run is a stretch of consecutive words in which words ``period`` apart are equal, for the smallest
such period, and which no neighbouring word extends. Loops of a broken generator and copied menus are runs.

1. *Stretches.* In a run of at least ``MIN_WORDS`` words and three periods, every ``GRAM`` words
   occur a second time at most a period away. Only stretches where that holds can have a run, and they hold it whole.
2. *Suffix trees* of the stretches and of their reversal are built from left to right. A tour of a tree
   notes the depth of the shallowest node between neighbouring leaves, so that the
   longest common extension of two places is a minimum over a range, looked up in constant time.
3. *Lyndon roots.* Every run holds a period that is a Lyndon word by the order of the symbols or by its reverse. The longest
   Lyndon words at all places are the candidates; each is extended to both sides as far as its period lasts.

Documents never meet, so nothing is shuffled. Memory is bounded by ``TOGETHER`` words or the longest stretch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricewise.llm import textbytes

MIN_WORDS = 24
MIN_PERIODS = 3
#: Words that recur around every place of a run, also in its middle: length - 2 * period + 1, at its least.
GRAM = 9
TOGETHER = 20_000

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def suffix_tree(text: list[int], symbols: int) -> tuple[list[int], list[int], dict[int, int]]:
    """Start and end of the edge into each node, and the node below ``node * symbols + first symbol of the edge``.

    Node 0 is the root. The text's last symbol must occur once; edges into leaves end with the text, and leaves
    are numbered in the order of their suffixes.
    """
    n = len(text)
    start, end, link, below = [0], [0], [0], {}
    node = edge = length = waiting = 0
    for i, symbol in enumerate(text):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = i
            key = node * symbols + text[edge]
            to = below.get(key)
            if to is None:
                below[key] = len(start)
                start.append(i)
                end.append(n)
                link.append(0)
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                span = end[to] - start[to]
                if length >= span:
                    node, edge, length = to, edge + span, length - span
                    continue
                at = start[to] + length
                if text[at] == symbol:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                inner = len(start)
                start += start[to], i
                end += at, n
                link += 0, 0
                start[to] = at
                below[key] = inner
                below[inner * symbols + text[at]] = to
                below[inner * symbols + symbol] = inner + 1
                if unlinked:
                    link[unlinked] = inner
                unlinked = inner
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return start, end, below


class Extensions:
    """Longest common extensions of the suffixes of a text, which must end with a symbol that occurs once."""

    def __init__(self, text: list[int], symbols: int):
        start, end, below = suffix_tree(text, symbols)
        n, nodes = len(text), len(start)
        keys = np.fromiter(below.keys(), np.int64, len(below))
        children = np.fromiter(below.values(), np.int64, len(below))
        parents = keys // symbols
        order = np.lexsort((-keys, parents))  # the last child is visited first
        first = np.searchsorted(parents[order], np.arange(nodes + 1)).tolist()
        children = children[order].tolist()
        suffix = (np.cumsum(np.array(end) == n) - 1).tolist()
        leaves, between, low = [], [], 0
        tour = [(0, 0, 0)]  # node, depth of its parent, whether the tour comes down to it from the parent's earlier children
        while tour:
            node, depth, again = tour.pop()
            if again:
                low = depth
            a, b = first[node], first[node + 1]
            if a == b:
                leaves.append(suffix[node])
                between.append(low)
            else:
                depth += end[node] - start[node]
                tour += [(child, depth, 1) for child in children[a : b - 1]]
                tour.append((children[b - 1], depth, 0))
        self.rank = np.empty(n, np.int64)
        self.rank[leaves] = np.arange(n)
        self.least = [np.array(between[1:], np.int32)]  # by ranges of 1, 2, 4 and more neighbours
        while 2 << len(self.least) - 1 < n:
            half, last = 1 << len(self.least) - 1, self.least[-1]
            self.least.append(np.minimum(last[:-half], last[half:]))

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Symbols that the suffixes at ``i`` and ``j``, which must differ, have in common."""
        a, b = np.minimum(self.rank[i], self.rank[j]), np.maximum(self.rank[i], self.rank[j])
        level, out = np.frexp(b - a)[1] - 1, np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.least[k][a[at]], self.least[k][b[at] - (1 << int(k))])
        return out


def _next_smaller(values: list[int]) -> list[int]:
    """Place of the next smaller value after each, the length if there is none."""
    out, waiting = [len(values)] * len(values), []
    for i, value in enumerate(values):
        while waiting and values[waiting[-1]] > value:
            out[waiting.pop()] = i
        waiting.append(i)
    return out


def find_runs(text: list[int]) -> np.ndarray:
    """Rows (start, length, period) of all runs of positive integers with at least three periods, by start and period."""
    n, symbols = len(text), max(text, default=0) + 1
    if not n:
        return np.zeros((0, 3), np.int64)
    ahead, behind = Extensions([*text, 0], symbols), Extensions([*text[::-1], 0], symbols)
    found = []
    for rank in (ahead.rank, -ahead.rank):
        i, j = np.arange(n), np.array(_next_smaller(rank.tolist())[:n])
        i, j = i[j <= n], j[j <= n]
        left = behind.common(n - i, n - j)
        length = left + j - i + ahead.common(i, j)
        found.append(np.stack([i - left, length, j - i], 1)[length >= MIN_PERIODS * (j - i)])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _stretches(words: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int]]:
    """(text, first word, end) of the parts of all texts that can have runs; words are hashes, numbered over all texts."""
    n = len(words) - GRAM + 1
    if n < MIN_WORDS - GRAM + 1:
        return []
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    grams = words[:n].copy()
    for i in range(1, GRAM):
        grams = grams * np.uint64(0x9FB21C651E98DF25) + words[i : n + i]
    grams = textbytes.mix(grams + text[:n].astype(np.uint64))
    order = np.argsort(grams, kind="stable")
    same = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    same = same[text[order[same]] == text[order[same + 1] + GRAM - 1]]
    gap = np.full(n + 1, n)
    gap[order[same]] = order[same + 1] - order[same]
    recurs = np.zeros(n + 1, bool)
    recurs[order[same]] = recurs[order[same + 1]] = True
    edge = recurs.copy()
    edge[1:] &= ~recurs[:-1]
    edge[1:n] |= recurs[1:n] & (text[1:n] != text[: n - 1])
    starts = np.flatnonzero(edge)
    if not len(starts):
        return []
    sizes = np.add.reduceat(recurs.astype(np.int64), starts) + GRAM - 1
    fits = (sizes >= MIN_WORDS) & (np.minimum.reduceat(gap, starts) * MIN_PERIODS <= sizes)
    return [(int(text[a]), int(a), int(a + size)) for a, size in zip(starts[fits], sizes[fits])]


def _runs_by_text(texts: pa.Array) -> dict[int, list[tuple[int, int, int]]]:
    """Runs (start, length, period) of those texts that have any."""
    data, offsets = textbytes.flat(texts)
    begins, ends, first = textbytes.word_spans(data, offsets)
    stretches = _stretches(textbytes.span_hashes(textbytes.prefix_sums(data), begins, ends), first)
    found: dict[int, list[tuple[int, int, int]]] = {}
    while stretches:
        symbols, joined, places = {}, [], []
        while stretches and (not joined or len(joined) + stretches[-1][2] - stretches[-1][1] <= TOGETHER):
            text, a, b = stretches.pop()
            places.append((len(joined), text, a - int(first[text])))
            joined += [symbols.setdefault(word, len(symbols) + 1) for word in data[begins[a] : ends[b - 1]].tobytes().split()]
            joined.append(symbols.setdefault(len(joined), len(symbols) + 1))  # occurs once, so that no run goes on
        runs = find_runs(joined)
        runs = runs[runs[:, 1] >= MIN_WORDS]
        of = np.searchsorted([p[0] for p in places], runs[:, 0], "right") - 1
        for at, (start, length, period) in zip(of, runs.tolist()):
            base, text, word = places[at]
            found.setdefault(text, []).append((start - base + word, length, period))
    return {text: sorted(runs, key=lambda run: (run[0], run[2])) for text, runs in found.items()}


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that repeat an earlier period of a run."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) of every row: its runs of at least 24 words and three periods, and its text with one period of each.

    ``runs`` has start (a word's number, from 0), length and period, by start and then period. ``collapsed`` holds the
    words left, joined by one space; a word goes if any run contains it after that run's first period. A null or empty text has no
    words and no runs; rows with null or repeated ids are documents of their own. Other columns are left out.
    """
    key = docs.schema["doc_id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textbytes.slices(batch):
                found, texts = _runs_by_text(part.column("text")), []
                for i, text in enumerate(part.column("text").cast(pa.binary()).to_pylist()):
                    words = (text or b"").split()
                    texts.append(b" ".join(_collapsed(words, found[i]) if i in found else words))
                runs = pa.array([[dict(zip(("start", "length", "period"), run)) for run in found.get(i, ())] for i in range(part.num_rows)], RUNS)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), runs, pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {key}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
