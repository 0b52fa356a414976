"""Packing: tokenize, concatenate and cut into sequences of equal length.

The first pass tokenizes every document and notes how many tokens precede it in its
partition. The partitions' totals, one number each, are added up on the driver, which
gives every document its place in one long line of tokens. The second pass cuts that
line every ``length`` tokens: a document that crosses a cut yields one piece on each
side. No rows are shuffled, and only the last sequence needs padding.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from pricewise.llm import textbytes
from pricewise.llm.scratch import Scratch

#: The word split of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE_BYTES = 4 << 20

#: Bytes that can't begin a white-space character, so a space before one opens a token.
_SOLID = np.zeros(257, bool)
_SOLID[0x21:0x7F] = _SOLID[0xC3:0xE1] = _SOLID[0xE4:0xF5] = True


class Vocabulary:
    """A byte-level BPE vocabulary file, applied to whole batches of texts.

    Tokens never cross a space that stands before a visible character, so a batch is cut
    there, each distinct piece is encoded once, and the ids are put back in place.
    """

    def __init__(self, file: str | bytes):
        """``file``: the text of a tokenizer's JSON file. Its ids must follow the order of its merges."""
        model = json.loads(file)["model"]
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if all(c in byte_of for c in token)}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        order = [model["vocab"][a + b] for a, b in merges]
        if order != sorted(order) or len(merges) + 256 > len(ranks):
            raise ValueError("the vocabulary's ids don't follow the order of its merges")
        ranks = {token: i for token, i in ranks.items() if i < 256 + len(merges)}
        added = json.loads(file).get("added_tokens", [])
        if any(t.get("lstrip") or t.get("rstrip") or t.get("single_word") or t["content"].split() != [t["content"]] for t in added):
            raise ValueError("added tokens that hold or take in white space, or match whole words only, are not supported")
        self.added = {t["content"]: t["id"] for t in added}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.added)
        tokens = ranks | {token.encode(): i for token, i in self.added.items()}
        self.sizes = np.zeros(max(tokens.values()) + 1, np.int64)
        for token, i in tokens.items():
            self.sizes[i] = len(token)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids start (with the total at the end)."""
        data, offsets = textbytes.flat(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        opens = np.zeros(len(data) + 1, bool)
        opens[: len(data) - 1] = (data[:-1] == 32) & _SOLID[data[1:]]
        opens[offsets[1:] - 1] = False  # the next byte is another text's
        for token in self.added:  # white space before an added token is split as if the text ended there
            for found in re.finditer(re.escape(token.encode()), data):
                opens[max(found.start() - 1, 0)] = False
        opens[offsets] = True
        starts = np.flatnonzero(opens[:-1])
        ends = np.append(starts[1:], len(data))
        alone = np.isin(starts, offsets)
        keys = textbytes.span_hashes(textbytes.prefix_sums(data), starts, ends) ^ alone.astype(np.uint64)
        _, sample, which = np.unique(keys, return_index=True, return_inverse=True)
        counts, ids = np.zeros(len(sample), np.int64), []
        order = np.argsort(alone[sample], kind="stable")
        joint = sample[order[: np.count_nonzero(~alone[sample])]]
        if len(joint):
            sizes = ends[joint] - starts[joint]
            stops = np.cumsum(sizes)
            text = data[np.repeat(starts[joint] - stops + sizes, sizes) + np.arange(stops[-1])].tobytes().decode()
            ids.append(self.encoding.encode_to_numpy(text, allowed_special="all"))
            counts[order[: len(joint)]] = np.diff(np.searchsorted(np.cumsum(self.sizes[ids[0]]), stops) + 1, prepend=0)
        for i in order[len(joint) :]:
            ids.append(self.encoding.encode_to_numpy(data[starts[sample[i]] : ends[sample[i]]].tobytes().decode(), allowed_special="all"))
            counts[i] = len(ids[-1])
        at = np.zeros(len(sample), np.int64)
        at[order] = np.cumsum(counts[order]) - counts[order]
        each = counts[which]
        stops = np.cumsum(each)
        out = np.concatenate(ids)[np.repeat(at[which] - stops + each, each) + np.arange(stops[-1])]
        return out, np.append(0, stops)[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=1)
def _vocabulary(file: str) -> Vocabulary:
    """The vocabulary of a file's text, built once for all tasks of a Python worker."""
    return Vocabulary(file)


def pack(docs: DataFrame, vocabulary_file: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece: doc_id, start, size, ids, doc_tokens, sequence_id, offset.

    A document is its token ids and then ``end_id``; a null or empty text is that id alone.
    ``ids`` holds the piece's ids as little-endian unsigned 32-bit integers; ``start`` is its
    place in the document, ``offset`` its place in the sequence. Repeated rows are packed as often as they occur.
    """
    spark = docs.sparkSession
    with open(vocabulary_file, encoding="utf-8") as f:
        file = spark.sparkContext.broadcast(f.read())
    key = docs.schema["doc_id"].dataType.simpleString()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, part, before = _vocabulary(file.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in textbytes.slices(batch, limit=SLICE_BYTES):
                ids, first = vocabulary.encode(rows.column("text"))
                ids = np.insert(ids, first[1:], end_id).astype("<u4")
                first = first + np.arange(len(first))
                packed = pa.Array.from_buffers(pa.binary(), rows.num_rows, [None, pa.py_buffer((first * 4).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array([part] * rows.num_rows, pa.int32()), pa.array(before + first[:-1]), packed], names=["doc_id", "part", "before", "ids"])
                before += int(first[-1])

    tokens = Scratch(spark).save("tokens", docs.select("doc_id", "text").mapInArrow(tokenize, f"doc_id {key}, part int, before long, ids binary"))
    totals = tokens.selectExpr("part", "before + octet_length(ids) div 4 as total").groupBy("part").max("total").toPandas()
    totals.columns = ["part", "total"]
    base = np.zeros(int(totals.part.max()) + 2 if len(totals) else 1, np.int64)
    base[totals.part.to_numpy() + 1] = totals.total
    base = np.cumsum(base)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in textbytes.slices(batch, "ids", 4 * SLICE_BYTES):
                data, first = textbytes.flat(rows.column("ids"))
                sizes = np.diff(first) // 4
                place = base[rows.column("part").to_numpy()] + rows.column("before").to_numpy()
                pieces = (place + sizes - 1) // length - place // length + 1
                of = np.repeat(np.arange(rows.num_rows), pieces)
                nth = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = np.maximum((place[of] // length + nth) * length, place[of])
                stop = np.minimum((place[of] // length + nth + 1) * length, (place + sizes)[of])
                edges = np.append(0, np.cumsum(stop - start)) * 4
                ids = pa.Array.from_buffers(pa.binary(), len(of), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data)])
                columns = [rows.column("doc_id").take(pa.array(of)), start - place[of], stop - start, ids, sizes[of], start // length, start % length]
                yield pa.RecordBatch.from_arrays([pa.array(x) if isinstance(x, np.ndarray) else x for x in columns], names=["doc_id", "start", "size", "ids", "doc_tokens", "sequence_id", "offset"])

    return tokens.mapInArrow(cut, f"doc_id {key}, start long, size long, ids binary, doc_tokens long, sequence_id long, offset long")
