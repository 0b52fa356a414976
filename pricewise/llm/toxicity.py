"""Toxic passages: maximum-scoring segments of token log-odds.

1. Every token gets the log-odds of appearing in toxic against clean labelled
   documents. A Dirichlet prior at the token's rate in the whole corpus smooths
   both sides, and a token counts as toxic only by the lower confidence bound of
   its odds, so a rare word met once in a toxic text scores nothing.
2. A linear scan finds all maximal scoring segments of a document: runs of
   tokens whose summed log-odds no extension or cut improves.
3. The best segment of a clean text follows an extreme-value (Gumbel) law whose
   location grows with the log of the text's length. Its two constants are fitted
   on clean labelled documents and turn a segment's score into the number of such
   segments expected by chance; passages expected less than ``max_chance`` times
   are significant.
4. A logistic curve over the best segment's significance and strength gives the
   document's score.

Tokens are word stems, the first six bytes of a word, so that inflected forms share
their evidence. Runs of over 24 bytes without a space, as in languages that don't put
any, are read whole instead: they give a piece of six bytes every three bytes, so that a
term is met wherever it stands among three-byte characters. Tokens are hashed into 2**20
slots, which fixes the model's size.
A null or empty text has no passages and gets the score of no evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm import textbytes
from pricewise.llm.labelled import bounded_sample

SLOT_BITS = 20
PIECE_BYTES = 6
PIECE_STEP = 3
LONGEST_WORD = 24  # bytes; longer runs are cut into pieces
PASSAGE = "struct<first_word:int,words:int,score:double,chance:double>"


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray  # log-odds by slot
    rate: float  # of the extreme-value law
    location: float
    curve: np.ndarray  # weights of significance, strength and offset in the logistic curve

    def surprise(self, score, n_words):
        """Minus the log of how many segments of this score a clean text of this length has by chance."""
        return surprise(self.rate, self.location, score, n_words)

    def probability(self, score, n_words):
        return _logistic(_evidence(self.surprise(score, n_words), score) @ self.curve)


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _evidence(surprise, score):
    return np.stack([surprise, score, np.ones_like(score)], 1)


def surprise(rate: float, location: float, score, n_words):
    """At least -5, which is also the value of a text without a scoring token."""
    return np.where(np.asarray(score) > 0, np.maximum(rate * (score - location) - np.log(np.maximum(n_words, 1)), -5), -5)


def token_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of all tokens, the index of each text's first token (with the total at the end), and each token's word within its text."""
    data, offsets = textbytes.flat(texts)
    data = textbytes.lower(data)
    starts, ends, first = textbytes.word_spans(data, offsets)
    sizes = ends - starts
    long = sizes > LONGEST_WORD
    pieces = np.where(long, -(-(sizes - PIECE_BYTES) // PIECE_STEP) + 1, 1)
    edges = np.concatenate([[0], np.cumsum(pieces)])
    word = np.repeat(np.arange(len(starts)), pieces)
    at = starts[word] + (np.arange(edges[-1]) - edges[word]) * PIECE_STEP
    hashes = textbytes.span_hashes(textbytes.prefix_sums(data), at, np.minimum(at + PIECE_BYTES, ends[word]))
    in_text = word - np.repeat(first[:-1], np.diff(edges[first]))
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64), edges[first], in_text


def best_scores(scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Score of each text's best segment, 0 if no token scores above 0."""
    best = np.zeros(len(first) - 1)
    for i in np.unique(np.searchsorted(first, np.flatnonzero(scores > 0), "right") - 1):
        total = np.concatenate([[0.0], np.cumsum(scores[first[i] : first[i + 1]], dtype=float)])
        best[i] = np.max(total - np.minimum.accumulate(total))
    return best


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) of one text, in linear time.

    Each positive run opens a candidate. A candidate is merged with an earlier
    one that starts from a lower running total and ends at a lower one; links to
    the nearest earlier candidate with a lower start keep the search linear.
    """
    positive = np.concatenate([[False], scores > 0, [False]])
    edges = np.flatnonzero(positive[1:] != positive[:-1])
    total = np.concatenate([[0.0], np.cumsum(scores)])
    kept: list[tuple[int, int, float, float]] = []  # start, end, running total before and after
    lower: list[int] = []  # index of the nearest earlier candidate with a lower total before it
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        low, high = float(total[start]), float(total[end])
        while True:
            j = len(kept) - 1
            while j >= 0 and kept[j][2] >= low:
                j = lower[j]
            if j < 0 or kept[j][3] >= high:
                kept.append((start, end, low, high))
                lower.append(j)
                break
            start, low = kept[j][0], kept[j][2]
            del kept[j:], lower[j:]
    return [(start, end, high - low) for start, end, low, high in kept]


def _without_copies(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """One labelled document for each smallest hashed three-word shingle: copies of a text are one piece of evidence."""

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textbytes.slices(batch):
                hashes, first = textbytes.words(part.column("text"))
                least = [int(textbytes.shingles(hashes[a:b], 3).min(initial=2**64 - 1) >> np.uint64(1)) for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("label"), pa.array(least, pa.int64())], names=["doc_id", "label", "least"])

    key = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").mapInArrow(smallest, f"doc_id {key}, label int, least long")
    return rows.groupBy("label", "least").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "label")


def learn(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_labelled: int = 20_000, prior: float = 10.0, doubt: float = 3.0) -> ToxicityModel:
    """Fit the model on ``labels`` (doc_id, label column); corpus rates come from all of ``docs``.

    At most ``max_labelled`` labelled documents are used, copies once. ``prior`` is the
    weight of the corpus rate in documents, ``doubt`` the number of standard
    errors taken off a token's odds. Without both labels every score is the same.
    """
    sample = F.broadcast(_without_copies(docs, bounded_sample(labels, label, max_labelled)))
    texts = docs.select("doc_id", "text").join(sample, "doc_id", "left").select("text", "label")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((4, 1 << SLOT_BITS), np.int32)  # texts, clean texts, toxic texts with the slot; the last row for totals
        for batch in batches:
            for part in textbytes.slices(batch):
                slots, first, _ = token_slots(part.column("text"))
                text = np.repeat(np.arange(part.num_rows), np.diff(first))
                pairs = np.unique(text << SLOT_BITS | slots)
                group = pc.fill_null(part.column("label"), -1).to_numpy(zero_copy_only=False)
                slot, group_of = pairs & ((1 << SLOT_BITS) - 1), group[pairs >> SLOT_BITS]
                seen[0] += np.bincount(slot, minlength=1 << SLOT_BITS).astype(np.int32)
                for value in (0, 1):
                    seen[1 + value] += np.bincount(slot[group_of == value], minlength=1 << SLOT_BITS).astype(np.int32)
                seen[3, :3] += [part.num_rows, (group == 0).sum(), (group == 1).sum()]
        used = np.flatnonzero(seen[0])
        rows = [np.append(used, -1), *(np.append(seen[i, used], seen[3, i]) for i in range(3))]
        yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in rows], names=["slot", "texts", "clean", "toxic"])

    counts = (
        texts.mapInArrow(count, "slot long, texts long, clean long, toxic long")
        .groupBy("slot").agg(*(F.sum(c).alias(c) for c in ("texts", "clean", "toxic")))
        .where("clean + toxic > 0 or slot < 0").toPandas()
    )
    totals = counts[counts.slot < 0].sum()
    counts = counts[counts.slot >= 0]
    pseudo = 0.5 + prior * counts.texts.to_numpy() / max(totals.texts, 1)
    clean, toxic = counts.clean.to_numpy() + pseudo, counts.toxic.to_numpy() + pseudo
    odds = np.log(toxic / (totals.toxic + 1 + prior)) - np.log(clean / (totals.clean + 1 + prior))
    odds = np.where(odds > 0, np.maximum(odds - doubt * np.sqrt(1 / toxic + 1 / clean), 0), odds)
    weights = np.zeros(1 << SLOT_BITS, np.float32)
    weights[counts.slot.to_numpy()] = odds
    weights -= 0.05  # chance segments must lose score with length

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textbytes.slices(batch):
                slots, first, _ = token_slots(part.column("text"))
                yield pa.RecordBatch.from_arrays([pa.array(best_scores(weights[slots], first)), pa.array(np.diff(first)), part.column("label")], names=["best", "words", "label"])

    fit = texts.where("label is not null").mapInArrow(best, "best double, words long, label int").toPandas()
    return ToxicityModel(weights, *_calibrate(fit.best.to_numpy(float), fit.words.to_numpy(float), fit.label.to_numpy(float)))


def _calibrate(best: np.ndarray, words: np.ndarray, label: np.ndarray) -> tuple[float, float, np.ndarray]:
    """Constants of the extreme-value law of clean texts (by moments) and of the logistic curve (by Newton steps)."""
    clean = best[(label == 0) & (words > 0)]
    spread = clean.std() if len(clean) > 1 else 0.0
    rate = np.pi / np.sqrt(6) / max(spread, 0.1)
    centred = clean - np.log(np.maximum(words[(label == 0) & (words > 0)], 1)) / rate
    location = float(centred.mean() - 0.5772 / rate) if len(clean) else 0.0
    evidence, curve = _evidence(surprise(rate, location, best, words), best), np.zeros(3)
    for _ in range(40):
        p = _logistic(evidence @ curve)
        hessian = (evidence * (p * (1 - p))[:, None]).T @ evidence + 0.1 * np.eye(3)
        curve += np.clip(np.linalg.solve(hessian, evidence.T @ (label - p) - 0.1 * curve), -2, 2)
    return float(rate), location, curve


def toxic_passages(docs: DataFrame, model: ToxicityModel, max_chance: float = 0.05) -> DataFrame:
    """(doc_id, score, passages) of every document.

    ``passages`` lists every maximal segment that clean text of this length would
    hold fewer than ``max_chance`` times, by position.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in textbytes.slices(batch):
                slots, first, word = token_slots(part.column("text"))
                scores, words = model.weights[slots], np.diff(first)
                best = best_scores(scores, first)
                surprise = model.surprise(best, words)
                found: list[list[dict]] = [[] for _ in words]
                for i in np.flatnonzero((surprise > -np.log(max_chance)) & (words > 0)):
                    for start, end, total in maximal_segments(scores[first[i] : first[i + 1]]):
                        chance = float(np.exp(-model.surprise(total, words[i])))
                        if chance < max_chance:
                            low, high = int(word[first[i] + start]), int(word[first[i] + end - 1])
                            found[i].append({"first_word": low, "words": high - low + 1, "score": float(total), "chance": chance})
                passage = pa.struct([("first_word", pa.int32()), ("words", pa.int32()), ("score", pa.float64()), ("chance", pa.float64())])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.probability(best, words)), pa.array(found, pa.list_(passage))], names=["doc_id", "score", "passages"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {key}, score double, passages array<{PASSAGE}>")
