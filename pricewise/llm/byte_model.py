"""Language-model scores by context-tree weighting over bytes.

The next byte is predicted bit by bit, from its highest bit down. For every run of up
to ``DEPTH`` preceding bytes there is a node, which estimates each bit by the
Krichevsky-Trofimov rule from the bits seen after that run. A node's estimate is mixed with those
of its longer contexts by how well each explains the training text, so the tree
finds the depth that pays off in every place.

Training counts all runs of ``DEPTH + 1`` bytes of all training texts on the cluster. Every context seen at
least ``LEAST_SEEN`` times has a node, so the model grows with the corpus; the bytes after rarer contexts are
estimated together at the longest context that has one.

The tree is never in one place. Contexts are dealt by their last two bytes, which keeps each branch together, and a
task estimates its branches for the runs that the texts hold. Only contexts of up to two bytes, whose number the
alphabet bounds, meet on the driver. The estimates form a table by run, which is joined to the distinct runs of each
slice of texts.

Texts are modelled with A-Z lower-cased and one end symbol, a zero byte, after each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pricewise.llm import textbytes
from pricewise.llm.scratch import Scratch

DEPTH = 5
LEAST_SEEN = 8
BRANCH_RUNS = 50_000  # distinct runs, on average, that one task estimates at once
SLICE_BYTES = 16 << 20
PAIR = 0xFFFF


def framed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes with ``DEPTH`` zeros before and one after each text, the places to predict, and each text's first one."""
    data, offsets = textbytes.flat(texts)
    sizes, n = np.diff(offsets), len(offsets) - 1
    out = np.zeros(len(data) + n * (DEPTH + 1), np.uint8)
    first = offsets + np.arange(n + 1)
    places = np.arange(first[-1]) + np.repeat(DEPTH * np.arange(1, n + 1), sizes + 1)
    inside = np.ones(first[-1], bool)
    inside[first[1:] - 1] = False
    out[places[inside]] = textbytes.lower(data)
    return out, places, first


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shift = np.ones_like(x)
    for i in range(6):
        shift *= x + i
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) - np.log(shift)


def _by_rows(function, counts: np.ndarray, rows: int = 1024) -> np.ndarray:
    """``function`` of the counts' bit prefixes, a block of rows at a time to save memory."""
    parts = [function(_heap(counts[i : i + rows])) for i in range(0, len(counts), rows)]
    return np.concatenate(parts) if parts else np.zeros((0, 255))


def _evidence(heap: np.ndarray) -> np.ndarray:
    """Log probability that the estimator gives to all bits counted at each of the 255 bit nodes."""
    out, seen = np.zeros((len(heap), 255)), heap[:, 1:256] > 0
    a, b = heap[:, 2::2][seen], heap[:, 3::2][seen]
    out[seen] = _log_gamma(a + 0.5) + _log_gamma(b + 0.5) - _log_gamma(a + b + 1) - np.log(np.pi)
    return out


def _ones(heap: np.ndarray) -> np.ndarray:
    """Estimated probability of a one at each bit node."""
    a, b = heap[:, 2::2], heap[:, 3::2]
    return ((b + 0.5) / (a + b + 1)).astype(np.float32)


def _heap(counts: np.ndarray) -> np.ndarray:
    """Counts of all bit prefixes: node i has the children 2 i and 2 i + 1, bytes are nodes 256 to 511."""
    out = np.zeros((len(counts), 512))
    out[:, 256:] = counts
    for i in range(255, 0, -1):
        out[:, i] = out[:, 2 * i] + out[:, 2 * i + 1]
    return out


def _steps(byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eight bit nodes on the way to each byte, counted from 0, and the bits taken there."""
    shift = np.arange(8, 0, -1)
    return ((256 | byte[:, None]) >> shift) - 1, (byte[:, None] >> (shift - 1)) & 1


def _find(contexts: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Row of each wanted context, -1 if it has no node."""
    if not len(contexts):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(contexts, wanted), len(contexts) - 1)
    return np.where(contexts[at] == wanted, at, -1)


def _level(gram: np.ndarray, n: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Contexts of one depth that have a node, and how often each byte follows them."""
    contexts, row = np.unique((gram >> 8) & ((1 << 8 * depth) - 1), return_inverse=True)
    keep = np.bincount(row, n, len(contexts)) >= (LEAST_SEEN if depth else 0)
    of = keep[row]
    place = (np.cumsum(keep) - 1)[row[of]] << 8 | gram[of] & 255
    return contexts[keep], np.bincount(place, n[of], keep.sum() << 8).reshape(-1, 256)


def _mixed(levels: list, top: int, weighted: np.ndarray | None = None) -> tuple[list, list, np.ndarray]:
    """By level from depth ``top``: the weight of a node's own estimate, and its estimate where no longer context has a node.

    Also the evidence of the first level's nodes with all below them; ``weighted`` is that of the last level, if known.
    """
    own, rest = [None] * len(levels), [None] * len(levels)
    for i in range(len(levels) - 1 - (weighted is not None), -1, -1):
        contexts, counts = levels[i]
        total = _by_rows(_evidence, counts)
        own[i], rest[i] = np.ones(total.shape, np.float32), np.zeros(total.shape, np.float32)
        if i + 1 < len(levels) and len(levels[i + 1][0]):
            parent = np.searchsorted(contexts, levels[i + 1][0] & ((1 << 8 * (top + i)) - 1))
            left = counts.copy()
            np.subtract.at(left, parent, levels[i + 1][1])
            split = _by_rows(_evidence, left)
            np.add.at(split, parent, weighted)
            has = np.isin(np.arange(len(contexts)), parent)[:, None]
            mixed = np.where(has, np.logaddexp(total, split) - np.log(2), total)
            own[i] = np.where(has, np.exp(np.minimum(total - np.log(2) - mixed, 0)), 1).astype(np.float32)
            rest[i] = _by_rows(_ones, left)
            total = mixed
        weighted = total
    return own, rest, weighted


def _branches(rows: pa.Table) -> pa.Table:
    """Estimates for the runs of some branches, from the contexts of two bytes on, and those contexts' counts and evidence.

    A run's ``bits`` are the probabilities of a one on the way to its last byte, null if its two-byte context has no node.
    """
    gram, n = rows.column("gram").to_numpy(), rows.column("n").to_numpy()
    levels = [_level(gram[n > 0], n[n > 0], d) for d in range(2, DEPTH + 1)]
    own, rest, weighted = _mixed(levels, 2)
    bits, known = np.zeros((len(gram), 8), np.float32), _find(levels[0][0], gram >> 8 & PAIR) >= 0
    steps = _steps(gram & 255)[0]
    shorter, carry = np.zeros((len(levels[0][0]), 255), np.float32), np.ones((len(levels[0][0]), 255), np.float32)
    for i, (contexts, counts) in enumerate(levels):
        if i:
            parent = np.searchsorted(levels[i - 1][0], contexts & ((1 << 8 * (i + 1)) - 1))
            shorter, carry = shorter[parent], carry[parent]
        shorter = shorter + carry * own[i] * _by_rows(_ones, counts)
        carry = carry * (1 - own[i])
        node = _find(contexts, gram >> 8 & ((1 << 8 * (i + 2)) - 1))
        at = np.flatnonzero(node >= 0)
        bits[at] = (shorter + carry * rest[i])[node[at, None], steps[at]]
    packed = [bits[i].tobytes() if known[i] else None for i in range(len(gram))]
    pairs, counts = levels[0]
    return pa.table({
        "gram": np.concatenate([gram, pairs]), "bits": pa.array(packed + [None] * len(pairs), pa.binary()),
        "counts": pa.array([None] * len(gram) + [c.tobytes() for c in counts], pa.binary()),
        "evidence": pa.array([None] * len(gram) + [w.tobytes() for w in weighted], pa.binary()),
    })


def _trunk(short: tuple[np.ndarray, np.ndarray], pairs: tuple[np.ndarray, np.ndarray], weighted: np.ndarray) -> np.ndarray:
    """For each last byte: the shorter contexts' part of the estimate, the weight of the longer ones, and what replaces those without a node."""
    levels = [_level(*short, 0), _level(*short, 1), pairs]
    if not len(levels[0][0]):
        levels[0] = np.zeros(1, np.int64), np.zeros((1, 256))
    own, rest, _ = _mixed(levels, 0, weighted)
    first = own[0] * _by_rows(_ones, levels[0][1])
    out = np.zeros((3, 256, 255), np.float32)
    out[0] = first + (1 - own[0]) * rest[0]
    of = levels[1][0]
    out[0, of] = first + (1 - own[0]) * own[1] * _by_rows(_ones, levels[1][1])
    out[1, of], out[2, of] = (1 - own[0]) * (1 - own[1]), rest[1]
    return out


def grams(docs: DataFrame) -> DataFrame:
    """(gram, n): all runs of ``DEPTH + 1`` bytes, the last one in the lowest 8 bits, and how often they occur."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textbytes.slices(batch, limit=SLICE_BYTES):
                found, n = np.unique(_runs(part.column("text"))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["gram", "n"])

    return docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The run that ends at each place to predict, and each text's first place."""
    data, places, first = framed(texts)
    key = np.zeros(len(data), np.int64)
    for back in range(DEPTH + 1):
        key[back:] |= data[: len(data) - back].astype(np.int64) << 8 * back
    return key[places], first


def gram_logs(trained: DataFrame, wanted: DataFrame, scratch: Scratch) -> DataFrame:
    """(gram, log10) of each of the ``wanted`` grams: the log probability of its last byte after the others.

    ``trained`` has the training texts' grams and their counts; without any, every byte is as likely as another.
    """
    asked = wanted.select("gram", F.lit(0).cast("long").alias("n"))
    runs = scratch.save("runs", trained.select("gram", "n").union(asked).groupBy("gram").agg(F.sum("n").alias("n")))
    parts = runs.count() // BRANCH_RUNS + 1
    pair = F.shiftright("gram", 8).bitwiseAND(F.lit(PAIR))
    branches = runs.groupBy(F.pmod(F.xxhash64(pair), F.lit(parts)).alias("part")).applyInArrow(_branches, "gram long, bits binary, counts binary, evidence binary")
    branches = scratch.save("branches", branches)
    short = runs.where("n > 0").groupBy(F.col("gram").bitwiseAND(F.lit(PAIR)).alias("gram")).agg(F.sum("n").alias("n")).toPandas()
    pairs = branches.where("counts is not null").select("gram", "counts", "evidence").toPandas().sort_values("gram")
    matrix = lambda column, width: np.frombuffer(b"".join(pairs[column]), np.float64).reshape(-1, width)
    trunk = _trunk((short.gram.to_numpy(np.int64), short.n.to_numpy(np.int64)), (pairs.gram.to_numpy(np.int64), matrix("counts", 256)), matrix("evidence", 255))
    trunk = scratch.spark.sparkContext.broadcast(trunk)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gram = batch.column("gram").to_numpy()
            steps, taken = _steps(gram & 255)
            shorter, carry, instead = (part[(gram >> 8 & 255)[:, None], steps] for part in trunk.value)
            known = batch.column("bits").is_valid().to_numpy(zero_copy_only=False)
            instead[known] = np.frombuffer(b"".join(batch.column("bits").drop_null().to_pylist()), np.float32).reshape(-1, 8)
            one = (shorter + carry * instead).astype(np.float64)
            logs = np.log10(np.maximum(np.where(taken == 1, one, 1 - one), 1e-9)).sum(1)
            yield pa.RecordBatch.from_arrays([batch.column("gram"), pa.array(logs)], names=["gram", "log10"])

    logs = scratch.save("logs", branches.where("counts is null").select("gram", "bits").mapInArrow(finish, "gram long, log10 double"))
    scratch.drop("runs")
    scratch.drop("branches")
    return logs


def sliced(docs: DataFrame) -> DataFrame:
    """The documents with ``slice``, which numbers runs of rows whose texts fit one step of the scoring."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, size = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for part in textbytes.slices(batch, limit=SLICE_BYTES):
                size += part.column("text").nbytes
                if size > SLICE_BYTES:
                    at, size = at + 1, part.column("text").nbytes
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), at)), *part.columns], names=["slice", *part.schema.names])

    return docs.mapInArrow(number, StructType([StructField("slice", LongType()), *docs.schema.fields]))


def text_scores(docs: DataFrame, training: DataFrame, scratch: Scratch) -> DataFrame:
    """(doc_id, n_bytes, score): the log10 probability of each text under the model of ``training``; a null text is an empty one."""
    scores = sliced_scores(scratch.save("texts", sliced(docs.select("doc_id", "text"))), training, scratch)
    scratch.drop("texts")
    return scores


def sliced_scores(texts: DataFrame, training: DataFrame, scratch: Scratch) -> DataFrame:
    """``text_scores`` of a table that was saved from ``sliced`` documents."""
    key = texts.schema["doc_id"].dataType.simpleString()

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slices = batch.column("slice").to_numpy()
            for at in np.unique(slices):
                found = np.unique(_runs(batch.column("text").filter(pa.array(slices == at)))[0])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), at)), pa.array(found)], names=["slice", "gram"])

    def score(texts: pa.Table, logs: pa.Table) -> pa.Table:
        gram, log10 = logs.column("gram").to_numpy(), logs.column("log10").to_numpy()
        order = np.argsort(gram)
        gram, log10, done = gram[order], log10[order], []
        for batch in texts.to_batches():
            for part in textbytes.slices(batch):
                runs, first = _runs(part.column("text"))
                sums = textbytes.text_sums(log10[np.searchsorted(gram, runs)], first)
                done.append(pa.table({"doc_id": part.column("doc_id"), "n_bytes": np.diff(first) - 1, "score": sums}))
        return pa.concat_tables(done)

    asked = scratch.save("asked", texts.mapInArrow(ask, "slice long, gram long"))
    logs = gram_logs(grams(training), asked.select("gram").distinct(), scratch)
    answers = asked.join(logs, "gram").select("slice", "gram", "log10")
    scores = texts.select("slice", "doc_id", "text").groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(score, f"doc_id {key}, n_bytes long, score double")
    scores = scratch.save("scores", scores)
    for name in ("asked", "logs"):
        scratch.drop(name)
    return scores
