"""Repeated passages: remove every byte that lies in a string seen earlier in the corpus.

A string of ``width`` bytes is repeated if it also starts earlier: in a document with a smaller
id, or further ahead in the same one. All bytes of repeated strings go, wherever they stand.

1. *Anchors.* The short string with the smallest hash among all in a window is the window's anchor. Equal
   windows have equal anchors, so neighbouring windows with one anchor form a segment, and equal
   windows lie in segments of equal anchors. Anchors that occur once can't hold a repeat.
2. *Suffix order.* The distinct segments of some anchors, each with its first place, are sorted by suffix
   to bring equal windows together. Segments that differ from all others around their anchor are left out. Each suffix falls into the group of its longest Lyndon prefix, found from right to left
   with pointers to the next smaller suffix. Groups are ordered by their prefixes, and one pass over
   the finished part of the order then places every member, without renaming and recursion.
   An anchor with more than ``LARGEST`` distinct segments is too much for one task: their windows are grouped
   by MD5 in Spark instead.
3. *Removal.* A segment's later occurrences are repeated as a whole, its first one where the suffix order found
   an earlier place. The documents' repeated runs are then joined and cut out.

Copies of a segment are merged before segments are shuffled, so a passage that very many documents share stays small.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm import textbytes
from pricewise.llm.scratch import Scratch

ANCHOR = 24
SLOT_BITS = 24  # of an anchor's hash; the low bits, as anchors are chosen for small hashes
LARGEST = 2_000  # distinct segments of one anchor whose suffixes one task orders
TOGETHER = 250  # distinct segments, on average, that are ordered at once
CORES = 4  # strings looked up for each segment before its suffixes are ordered
COMPARED = 50_000


def suffix_order(text: bytes) -> list[int]:
    """Starts of all suffixes in ascending order."""
    n = len(text)
    following = [n] * n  # start of the next smaller suffix, where the longest Lyndon prefix ends
    prefixes = [b""] * n
    latest, before = [-1] * (n + 1), [-1] * n  # chains of the suffixes whose prefixes end at one place
    for i in range(n - 1, -1, -1):
        end = i + 1
        prefix = text[i:end]
        while end < n and prefix < prefixes[end]:
            end = following[end]
            prefix = text[i:end]
        following[i], prefixes[i] = end, prefix
        before[i], latest[end] = latest[end], i
    size = Counter(prefixes)
    groups = sorted(size)
    number = {prefix: i for i, prefix in enumerate(groups)}
    group = [number[prefix] for prefix in prefixes]
    free = [0, *accumulate(size[prefix] for prefix in groups)]
    order = [0] * n
    for rank in range(-1, n):
        i = latest[n if rank < 0 else order[rank]]
        while i >= 0:
            place = free[group[i]]
            order[place] = i
            free[group[i]] = place + 1
            i = before[i]
    return order


def segments(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes and, for each segment, its anchor's hash, its text, its start in the text and its number of windows."""
    data, offsets = textbytes.flat(texts)
    span = width - ANCHOR + 1
    if len(data) < width:
        return data, *(np.zeros(0, np.int64) for _ in range(4))
    sums = textbytes.prefix_sums(data)
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = textbytes.span_hashes(sums, at, at + ANCHOR)
    bits = np.uint64(max(int(len(data)).bit_length(), 1))
    ranked = (hashes >> bits << bits) | at.astype(np.uint64)
    padded = np.full(-(-len(ranked) // span) * span + span, 2**64 - 1, np.uint64)
    padded[: len(ranked)] = ranked
    blocks = padded.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    behind = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    windows = len(data) - width + 1
    anchor = (np.minimum(ahead[:windows], behind[span - 1 : span - 1 + windows]) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:windows]
    inside = np.arange(windows) + width <= offsets[text + 1]
    new = np.ones(windows, bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1]
    starts = np.flatnonzero(new & inside)
    counts = np.add.reduceat(inside.astype(np.int64), np.flatnonzero(new))[inside[np.flatnonzero(new)]] if len(starts) else starts
    return data, hashes[anchor[starts]].view(np.int64), text[starts], starts, counts


def alike(rows: pd.DataFrame, width: int) -> np.ndarray:
    """Which of the distinct segments may have a window in common with another one.

    Equal windows hold their anchor at the same place. Windows that start up to ``step`` bytes apart have a core in common,
    so a segment shares no window if none of its cores stands at the same distance from the anchor in another one.
    """
    sizes = rows.segment.str.len().to_numpy()
    ends = np.cumsum(sizes)
    starts = ends - sizes
    sums = textbytes.prefix_sums(np.frombuffer(b"".join(rows.segment), np.uint8))
    at = np.arange(len(sums) - ANCHOR)
    hashes = textbytes.span_hashes(sums, at, at + ANCHOR).view(np.int64)
    found = np.flatnonzero(hashes == np.repeat(rows.anchor.to_numpy(), sizes)[: len(hashes)])
    anchor = found[np.searchsorted(found, starts)]  # the first one in a segment is that of all its windows
    step = -(-(width - ANCHOR + 1) // CORES)
    shared = np.zeros(len(rows), bool)
    for ahead in range(0, width - ANCHOR + 1, step):
        start, end = anchor - ahead, anchor - ahead + width - step + 1
        whole = np.flatnonzero((start >= starts) & (end <= ends))
        _, which, n = np.unique(textbytes.span_hashes(sums, start[whole], end[whole]), return_inverse=True, return_counts=True)
        shared[whole] |= n[which] > 1
    return shared


def repeated_runs(rows: pd.DataFrame, width: int) -> pd.DataFrame:
    """Runs of windows (doc_id, start, windows) of the given distinct segments that start earlier in another one."""
    rows = rows[alike(rows, width)]
    if rows.empty:
        return rows[["doc_id", "start", "windows"]]
    sizes = rows.segment.str.len().to_numpy() + 1
    text = b"".join(segment + b"\0" for segment in rows.segment)
    of = np.repeat(np.arange(len(rows)), sizes)
    shift = np.arange(len(text)) - (np.cumsum(sizes) - sizes)[of]
    order = np.array(suffix_order(text))
    order = order[shift[order] + width < sizes[of[order]]]
    flat = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), width)
    other = np.ones(len(order), bool)
    for at in range(1, len(order), COMPARED):  # in blocks, to bound memory
        pair = order[at - 1 : at + COMPARED]
        other[at : at + COMPARED] = (flat[pair[1:]] != flat[pair[:-1]]).any(axis=1)
    doc, start = rows.doc_id.to_numpy()[of[order]], rows.start.to_numpy()[of[order]] + shift[order]
    group = np.cumsum(other)
    by_place = np.lexsort((start, doc, group))
    later = by_place[1:][group[by_place[1:]] == group[by_place[:-1]]]
    later = later[np.lexsort((start[later], doc[later]))]
    doc, start = doc[later], start[later]
    new = np.ones(len(later), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    return pd.DataFrame({"doc_id": doc[first], "start": start[first], "windows": np.diff(np.append(first, len(later)))})


def remove_repeats(docs: DataFrame, width: int = 100) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_text) of every document; ``kept_text`` is binary.

    A null text is an empty one. Rows with a null doc_id keep their text and repeat nothing. doc_ids are taken to be unique integers.
    """
    scratch = Scratch(docs.sparkSession)
    texts = docs.select("doc_id", "text")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textbytes.slices(batch):
                found, n = np.unique(segments(part.column("text"), width)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["anchor", "n"])

    slot = F.col("anchor").bitwiseAND(F.lit((1 << SLOT_BITS) - 1))
    repeated = texts.where("doc_id is not null").mapInArrow(anchors, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
    words = repeated.groupBy(F.shiftright(slot, 5).cast("int").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(anchor & 31))")).alias("bits")).toPandas()
    marked = np.zeros(1 << (SLOT_BITS - 5), np.int64)  # a fixed-size filter; an anchor it lets through by chance is dropped later
    marked[words.word.to_numpy(np.int64)] = words.bits
    marked = docs.sparkSession.sparkContext.broadcast(marked)

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textbytes.slices(batch):
                data, anchor, text, start, count = segments(part.column("text"), width)
                place = anchor & ((1 << SLOT_BITS) - 1)
                keep = np.flatnonzero(marked.value[place >> 5] >> (place & 31) & 1)
                anchor, text, start, count = anchor[keep], text[keep], start[keep], count[keep]
                first = textbytes.flat(part.column("text"))[1]
                digests = pa.array(np.frombuffer(b"".join(hashlib.md5(data[a:b]).digest()[:8] for a, b in zip(start, start + count + width - 1)), np.int64))
                columns = [part.column("doc_id").take(pa.array(text)), pa.array(start - first[text]), pa.array(count), pa.array(anchor), digests]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "windows", "anchor", "digest"])

    key = docs.schema["doc_id"].dataType.simpleString()
    places = texts.where("doc_id is not null").mapInArrow(occurrences, f"doc_id {key}, start long, windows long, anchor long, digest long")
    places = scratch.save("places", places)
    distinct = places.groupBy("anchor", "digest").agg(F.min(F.struct("doc_id", "start", "windows")).alias("first"), F.count("*").alias("n"))
    distinct = scratch.save("segments", distinct.select("anchor", "digest", "first.*", "n"))
    several = distinct.groupBy("anchor").agg(F.count("*").alias("variants")).where("variants > 1")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textbytes.slices(batch):
                data, first = textbytes.flat(part.column("text"))
                found = part.column("found")
                text = np.repeat(np.arange(len(part)), pc.list_value_length(found).to_numpy(zero_copy_only=False))
                start, windows, anchor, variants = found.flatten().flatten()
                begin = first[text] + start.to_numpy()
                pieces = [data[a:b].tobytes() for a, b in zip(begin, begin + windows.to_numpy() + width - 1)]
                columns = [part.column("doc_id").take(pa.array(text)), start, windows, anchor, variants, pa.array(pieces, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "windows", "anchor", "variants", "segment"])

    by_doc = distinct.join(several, "anchor").groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "anchor", "variants")).alias("found"))
    cuts = texts.join(by_doc, "doc_id").mapInArrow(cut, f"doc_id {key}, start long, windows long, anchor long, variants long, segment binary")
    cuts = scratch.save("cuts", cuts)
    few = cuts.where(F.col("variants") <= LARGEST)
    groups = few.count() // TOGETHER + 1
    within = few.groupBy(F.pmod("anchor", F.lit(groups)).alias("group")).applyInPandas(lambda _, rows: repeated_runs(rows, width), f"doc_id {key}, start long, windows long")
    shift = F.explode(F.sequence(F.lit(0), F.col("windows").cast("int") - 1)).alias("shift")
    single = cuts.where(F.col("variants") > LARGEST).select("doc_id", "start", "segment", shift)
    single = single.select("doc_id", (F.col("start") + F.col("shift")).alias("start"), F.unhex(F.md5(F.expr(f"substring(segment, shift + 1, {width})"))).alias("window"))
    first = F.struct("doc_id", "start")
    across = single.join(single.groupBy("window").agg(F.min(first).alias("first"), F.count("*").alias("n")).where("n > 1"), "window")
    across = across.where(first != F.col("first")).select("doc_id", "start", F.lit(1).cast("long").alias("windows"))
    copies = places.join(distinct.where("n > 1").select("anchor", "digest", F.struct("doc_id", "start").alias("first")), ["anchor", "digest"])
    copies = copies.where(first != F.col("first")).select("doc_id", "start", "windows")
    spans = copies.union(within).union(across).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textbytes.slices(batch):
                data, first = textbytes.flat(part.column("text"))
                spans = part.column("spans")
                text = np.repeat(np.arange(len(part)), pc.fill_null(pc.list_value_length(spans), 0).to_numpy(zero_copy_only=False))
                start, windows = (column.to_numpy() for column in spans.flatten().flatten())
                start = first[text] + start
                change = np.bincount(start, minlength=len(data) + 1) - np.bincount(start + windows + width - 1, minlength=len(data) + 1)
                gone = np.cumsum(change)[:-1] > 0
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                edges = first[:-1][first[:-1] < len(data)]
                begins[edges] = gone[edges]
                removed, runs = (np.concatenate([[0], np.cumsum(marks)])[first] for marks in (gone, begins))
                kept, ends = data[~gone], first - removed
                texts_left = [kept[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
                counts = [pa.array(np.diff(x).astype(np.int64)) for x in (first, removed, runs)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *counts, pa.array(texts_left, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_text"])

    return texts.join(spans, "doc_id", "left").mapInArrow(remove, f"doc_id {key}, n_bytes long, n_removed long, n_spans long, kept_text binary")
