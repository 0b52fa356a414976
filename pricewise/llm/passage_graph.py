"""Repeated passages of words, found in a compacted De Bruijn graph.

Every ``width`` consecutive words of a document, a window, are an edge of the graph; windows that follow each other meet in a node.
A passage that documents share is a path that they all walk. Words covered by a window that starts earlier, in a
document with a smaller id or further ahead in the same one, are removed.

1. *Paths.* Neighbouring windows with the same anchor, the short run of words with the smallest hash in them, form a path. Equal windows
   have equal anchors. If an anchor always stands in the same path, that path doesn't branch and counts as one edge from here on.
   Anchors that occur once have no repeated edge. Both are kept in filters of a fixed size; what they let through by chance
   costs time but changes nothing.
2. *Repeats.* Edges are joined with the first place of each repeated one. Edges that lie side by side in a document and at their
   first places form one span, however long.
3. *Verification.* Source and copy of every span are read again, and a span goes only if both have the same words.

Hot passages stay small: first places are aggregated before the shuffle, and joins meet one row per edge.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.llm import textbytes
from pricewise.llm.scratch import Scratch

ANCHOR = 8
FILTER_BITS = 27
BLOCK = 2048  # words of 64 bits that reach the driver in one row


def _spans_of_words(sums: np.ndarray, words: int) -> np.ndarray:
    """Hash of every run of so many words."""
    starts = np.arange(max(len(sums) - words, 0))
    return textbytes.span_hashes(sums, starts, starts + words)


def paths(texts: pa.Array, width: int) -> tuple[np.ndarray, ...]:
    """Anchor, hash, text, first word in the text and number of windows of every path, and the hashes and places of all windows.

    The last two are in the order of the paths' windows.
    """
    data, offsets = textbytes.flat(texts)
    begins, ends, first = textbytes.word_spans(data, offsets)
    words = textbytes.span_hashes(textbytes.prefix_sums(data), begins, ends)
    if len(words) < width:
        return tuple(np.zeros(0, np.int64) for _ in range(7))
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * textbytes.powers(len(words) + 1)[0][: len(words)], out=sums[1:])
    anchors, windows = _spans_of_words(sums, min(ANCHOR, width)), _spans_of_words(sums, width)
    low = np.uint64(0xFFFFFFFF)
    lowest, reach, span = anchors & ~low | np.arange(len(anchors)).astype(np.uint64), 1, width - min(ANCHOR, width) + 1
    while reach < span:
        step = min(reach, span - reach)
        lowest, reach = np.minimum(lowest[:-step], lowest[step:]), reach + step
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.flatnonzero(text[: len(windows)] == text[width - 1 :])
    anchor = (lowest[at] & low).astype(np.int64)
    new = np.ones(len(at), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)
    starts = np.flatnonzero(new)
    count = np.diff(np.append(starts, len(at)))
    ends = at[starts] + count - 1
    whole = textbytes.mix(windows[at[starts]] * np.uint64(3) + windows[ends] * np.uint64(5) + count.astype(np.uint64))
    of = text[at[starts]]
    return anchors[anchor[starts]].view(np.int64), whole.view(np.int64), of, at[starts] - first[of], count, windows[at].view(np.int64), at - first[text[at]]


def _slot(column: str) -> Column:
    return F.col(column).bitwiseAND(F.lit((1 << FILTER_BITS) - 1)).alias("slot")


def _filters(rows: DataFrame, *wanted: Column) -> list[np.ndarray]:
    """Filters of a fixed size: for each condition, the bits of the slots of its rows."""
    bit = F.expr("shiftleft(1L, int(slot & 63))")
    words = rows.groupBy(F.shiftright("slot", 6).alias("word")).agg(*(F.bit_or(F.when(w, bit).otherwise(F.lit(0).cast("long"))).alias(f"f{i}") for i, w in enumerate(wanted)))
    names = [f"f{i}" for i in range(len(wanted))]

    def pack(part: pa.Table) -> pa.Table:
        out, at = np.zeros((len(names), BLOCK), np.int64), part.column("word").to_numpy()
        for i, name in enumerate(names):
            out[i, at % BLOCK] = part.column(name).to_numpy()
        return pa.table({"block": [int(at[0]) // BLOCK], **{name: [out[i].tobytes()] for i, name in enumerate(names)}})

    blocks = words.groupBy(F.shiftright("word", BLOCK.bit_length() - 1).alias("block")).applyInArrow(pack, "block long, " + ", ".join(f"{n} binary" for n in names))
    out = [np.zeros((1 << FILTER_BITS) // 64, np.int64) for _ in names]
    for row in blocks.collect():
        for bits, packed in zip(out, row[1:]):
            bits[row[0] * BLOCK : (row[0] + 1) * BLOCK] = np.frombuffer(packed, np.int64)
    return out


def _marked(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    slots = slots & ((1 << FILTER_BITS) - 1)
    return (bits[slots >> 6] >> (slots & 63) & 1).astype(bool)


def repeated_spans(docs: DataFrame, width: int, scratch: Scratch) -> DataFrame:
    """(doc_id, start, words, from_doc, from_start): spans of words whose windows all start earlier, side by side, in another place."""
    texts, key = docs.where("doc_id is not null").select("doc_id", "text"), docs.schema["doc_id"].dataType.simpleString()

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textbytes.slices(batch):
                anchor, whole, *_ = paths(part.column("text"), width)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(whole.astype(np.int32))], names=["anchor", "path"])

    anchors = texts.mapInArrow(find_anchors, "anchor long, path int").groupBy("anchor")
    anchors = anchors.agg(F.count("*").alias("n"), F.min("path").alias("low"), F.max("path").alias("high")).where("n > 1")
    anchors = scratch.save("anchors", anchors.select(_slot("anchor"), (F.col("low") != F.col("high")).alias("branches")))
    filters = docs.sparkSession.sparkContext.broadcast(_filters(anchors, F.lit(True), F.col("branches")))

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, branches = filters.value
        for batch in batches:
            for part in textbytes.slices(batch):
                anchor, whole, text, start, count, windows, places = paths(part.column("text"), width)
                single = _marked(branches, anchor)
                path = np.flatnonzero(_marked(repeated, anchor) & ~single)
                each = np.flatnonzero(np.repeat(single, count))
                text = np.concatenate([text[path], np.repeat(text, count)[each]])
                edge, start = np.concatenate([whole[path], windows[each]]), np.concatenate([start[path], places[each]])
                count = np.concatenate([count[path], np.ones(len(each), np.int64)])
                order = np.lexsort((start, edge, text))
                again = np.zeros(len(order), bool)
                again[order[1:]] = (edge[order[1:]] == edge[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
                columns = [pa.array(edge), part.column("doc_id").take(pa.array(text)), pa.array(start), pa.array(count), pa.array(again)]
                yield pa.RecordBatch.from_arrays(columns, names=["edge", "doc_id", "start", "windows", "again"])

    edges = texts.mapInArrow(find_edges, f"edge long, doc_id {key}, start long, windows long, again boolean")
    first = edges.groupBy("edge").agg(
        F.min("doc_id").alias("from_doc"), F.min_by("start", F.when(~F.col("again"), F.col("doc_id"))).alias("from_start"), F.count("*").alias("n")
    )
    later = edges.join(first.where("n > 1").drop("n"), "edge").where("doc_id != from_doc or start != from_start")
    later = later.select("doc_id", "from_doc", (F.col("from_start") - F.col("start")).alias("shift"), "start", (F.col("start") + F.col("windows")).alias("end"))
    side = Window.partitionBy("doc_id", "from_doc", "shift").orderBy("start")
    before = F.max("end").over(side.rowsBetween(Window.unboundedPreceding, -1))
    later = later.withColumn("opens", F.coalesce(F.col("start") > before, F.lit(True)).cast("int")).withColumn("span", F.sum("opens").over(side))
    spans = later.groupBy("doc_id", "from_doc", "shift", "span").agg(F.min("start").alias("start"), (F.max("end") + width - 1 - F.min("start")).alias("words"))
    return scratch.save("spans", spans.select("doc_id", "start", "words", "from_doc", (F.col("start") + F.col("shift")).alias("from_start")))


def _cut(text: bytes, places: list[dict]) -> tuple[int, int, bytes, list[bytes]]:
    """Number of words, of those removed, the words left, and a digest of each place."""
    words = text.split()
    change = np.zeros(len(words) + 1, np.int64)
    for place in places:
        if place["from_doc"] is not None:
            change[place["start"]] += 1
            change[place["start"] + place["words"]] -= 1
    left = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)] if places else words
    digests = [hashlib.md5(b" ".join(words[place["start"] : place["start"] + place["words"]])).digest() for place in places]
    return len(words), len(words) - len(left), b" ".join(left), digests


def remove_passages(docs: DataFrame, width: int = 20) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) of every row; ``kept_text`` holds the words left, joined by one space.

    Words are runs of characters other than ASCII white space. A null text has none. doc_ids are taken to be unique: rows repeated as a whole are one
    document, and all of them keep its words. Rows with a null doc_id keep their words and repeat nothing. Other columns are left out.
    """
    scratch, key = Scratch(docs.sparkSession), docs.schema["doc_id"].dataType.simpleString()
    spans = repeated_spans(docs, width, scratch)
    ids = spans.select("doc_id").union(spans.select("from_doc")).select(F.xxhash64("doc_id").alias("id")).select(_slot("id"))
    touched = docs.sparkSession.sparkContext.broadcast(_filters(ids, F.lit(True))[0])
    rows, result = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("id")), f"doc_id {key}, n_words long, n_removed long, kept_text string"

    def chosen(batch: pa.RecordBatch, with_spans: bool) -> pa.RecordBatch:
        has = _marked(touched.value, batch.column("id").to_numpy()) & batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
        return batch.filter(pa.array(has == with_spans)).select(["doc_id", "text"])

    def with_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (chosen(batch, True) for batch in batches)

    def cut(part: pa.RecordBatch, places: list) -> pa.RecordBatch:
        done = [_cut(text or b"", of or []) for text, of in zip(part.column("text").cast(pa.binary()).to_pylist(), places)]
        n_words, n_removed, left, digests = zip(*done) if done else ((),) * 4
        columns = [part.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(left, pa.binary()).cast(pa.string()), pa.array(digests, pa.list_(pa.binary()))]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "kept_text", "digests"])

    def cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textbytes.slices(batch):
                yield cut(part, part.column("places").to_pylist()).append_column("places", part.column("places"))

    def keep_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textbytes.slices(chosen(batch, False)):
                yield cut(part, [None] * part.num_rows).select(["doc_id", "n_words", "n_removed", "kept_text"])

    texts, turn = rows.mapInArrow(with_spans, f"doc_id {key}, text string"), 0
    while True:
        sources = spans.select(F.col("from_doc").alias("doc_id"), F.col("from_start").alias("start"), "words", F.lit(None).alias("from_doc"), F.lit(None).alias("from_start"))
        places = spans.select(sources.columns).union(sources.distinct()).groupBy("doc_id").agg(F.collect_list(F.struct(sources.columns[1:])).alias("places"))
        joined = texts.join(places, "doc_id", "left")
        done = scratch.save(f"cut-{turn}", joined.mapInArrow(cut_spans, f"{result}, digests array<binary>, places {joined.schema['places'].dataType.simpleString()}"))
        read = done.select("doc_id", F.explode(F.arrays_zip("places", "digests")).alias("at")).select("doc_id", "at.places.*", "at.digests")
        source = read.where("from_doc is null").select(F.col("doc_id").alias("from_doc"), F.col("start").alias("from_start"), "words", F.col("digests").alias("source")).distinct()
        wrong = read.where("from_doc is not null").join(source, ["from_doc", "from_start", "words"]).where("digests != source")
        wrong = scratch.save(f"wrong-{turn}", wrong.select(spans.columns))
        if wrong.isEmpty():
            return done.select("doc_id", "n_words", "n_removed", "kept_text").union(rows.mapInArrow(keep_all, result))
        spans, turn = spans.join(wrong, spans.columns, "left_anti"), turn + 1  # different words with equal hashes
