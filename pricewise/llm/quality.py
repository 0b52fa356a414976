"""Quality classifier: attention-based multiple-instance learning.

Labels belong to documents, but quality shows in passages. Every passage of a
text (``PASSAGE_BYTES`` bytes, the last one shorter) is encoded as two
histograms, pairs of neighbouring character classes, which show markup, shouting
and symbol noise in any language, and hashed words, and by the share of words that
repeat the word before. A small network turns each
encoding into a vector, gated attention learns from the documents' labels how much
each passage counts, and the weighted vector gives the document's score.

A null or empty text is one empty passage and gets a score like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm import textbytes
from pricewise.llm.labelled import bounded_sample

PASSAGE_BYTES = 600
HALF = 256  # character classes, and as many word slots
WIDTH = 2 * HALF + 1


def _classes() -> np.ndarray:
    """One of 16 classes for each byte."""
    groups = [b" \t\r\x0b\x0c", b"\n", b"0123456789", b".", b",;:", b"!?", b"'\"", b"()[]{}", b"|", b"<>", b"#$%&*+=^~@", b"-_/\\"]
    of = np.full(256, 15, np.int64)  # control characters and other bytes
    for i, group in enumerate(groups):
        of[list(group)] = i
    of[97:123], of[65:91], of[128:] = 12, 13, 14
    return of


_CLASS = _classes()


def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encodings of all passages, and the index of each text's first passage (with the total at the end)."""
    data, offsets = textbytes.flat(texts)
    sizes = np.diff(offsets)
    first = np.concatenate([[0], np.cumsum(np.maximum(1, -(-sizes // PASSAGE_BYTES)))])
    passage = np.repeat(first[:-1], sizes) + (np.arange(len(data)) - np.repeat(offsets[:-1], sizes)) // PASSAGE_BYTES
    out = np.zeros((first[-1], WIDTH), np.float32)
    kind = _CLASS[data]
    if len(data) > 1:
        out[:, :HALF] = np.bincount(passage[1:] * HALF + kind[:-1] * 16 + kind[1:], minlength=first[-1] * HALF).reshape(-1, HALF)
    small = textbytes.lower(data)
    starts, ends, _ = textbytes.word_spans(small, offsets)
    word = textbytes.span_hashes(textbytes.prefix_sums(small), starts, ends)
    of = passage[starts]
    out[:, HALF:-1] = np.bincount(of * HALF + (word >> np.uint64(56)).astype(np.int64), minlength=first[-1] * HALF).reshape(-1, HALF)
    out[:, -1] = np.bincount(of[1:][word[1:] == word[:-1]], minlength=first[-1]) / np.maximum(out[:, HALF:-1].sum(1), 1)
    for part in (out[:, :HALF], out[:, HALF:-1]):
        part /= np.maximum(part.sum(1, keepdims=True), 1)
    return np.sqrt(out), first


@dataclass
class QualityModel:
    """Weights: of the passage vectors, of the attention (signal, gate, mix) and of the score."""

    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w, bag = self.weights, np.repeat(np.arange(len(first) - 1), np.diff(first))
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        signal, gate = np.tanh(h @ w["signal"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        energy = (signal * gate) @ w["mix"]
        share = np.exp(energy - np.maximum.reduceat(energy, first[:-1])[bag])
        share /= np.add.reduceat(share, first[:-1])[bag]
        vector = np.add.reduceat(share[:, None] * h, first[:-1])
        logit = vector @ w["score"] + w["score_bias"]
        return {"bag": bag, "h": h, "signal": signal, "gate": gate, "share": share, "vector": vector, "p": 1 / (1 + np.exp(-np.clip(logit, -30, 30)))}

    def gradients(self, x: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self.forward(x, first)
        error = (f["p"] - label) / len(label)
        to_vector = (error[:, None] * w["score"])[f["bag"]]
        to_share = (f["h"] * to_vector).sum(1)
        to_energy = f["share"] * (to_share - np.add.reduceat(f["share"] * to_share, first[:-1])[f["bag"]])
        mixed = to_energy[:, None] * w["mix"]
        to_signal = mixed * f["gate"] * (1 - f["signal"] ** 2)
        to_gate = mixed * f["signal"] * f["gate"] * (1 - f["gate"])
        to_h = f["share"][:, None] * to_vector + to_signal @ w["signal"].T + to_gate @ w["gate"].T
        to_h *= 1 - f["h"] ** 2
        return {
            "encode": x.T @ to_h, "encode_bias": to_h.sum(0), "signal": f["h"].T @ to_signal, "gate": f["h"].T @ to_gate,
            "mix": (f["signal"] * f["gate"]).T @ to_energy, "score": f["vector"].T @ error, "score_bias": error.sum(keepdims=True),
        }


def fit(bags: list[np.ndarray], labels: np.ndarray, steps: int = 1500, batch: int = 64, rate: float = 3e-3, decay: float = 1e-3, seed: int = 7) -> QualityModel:
    """Train on one array of passage encodings per document, with Adam on batches of documents."""
    rng = np.random.default_rng(seed)
    shapes = {"encode": (WIDTH, 32), "encode_bias": (32,), "signal": (32, 16), "gate": (32, 16), "mix": (16,), "score": (32,), "score_bias": (1,)}
    model = QualityModel({k: (rng.normal(0, 1 / np.sqrt(s[0]), s) * (k[-4:] != "bias")).astype(np.float32) for k, s in shapes.items()})
    mean, square = ({k: np.zeros(s, np.float32) for k, s in shapes.items()} for _ in range(2))
    for step in range(1, steps + 1 if len(bags) else 1):
        chosen = rng.integers(0, len(bags), batch)
        first = np.concatenate([[0], np.cumsum([len(bags[i]) for i in chosen])])
        grads = model.gradients(np.concatenate([bags[i] for i in chosen]), first, labels[chosen])
        for k, g in grads.items():
            g = g + decay * model.weights[k] * (k[-4:] != "bias")
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.001 * (g * g - square[k])
            step_size = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            model.weights[k] -= (step_size * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return model


def learn(docs: DataFrame, labels: DataFrame, label: str = "quality", max_labelled: int = 4_000) -> QualityModel:
    """Fit the classifier on at most ``max_labelled`` documents of ``labels`` (doc_id, label column).

    Without labelled documents every score is about one half.
    """
    sample = F.broadcast(bounded_sample(labels, label, max_labelled))

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textbytes.slices(batch):
                x, first = encode(part.column("text"))
                bags = [x[a:b].astype(np.float16).tobytes() for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.string()), pa.array(bags, pa.binary()), part.column("label")], names=["doc_id", "passages", "label"])

    rows = docs.select("doc_id", "text").join(sample, "doc_id").mapInArrow(passages, "doc_id string, passages binary, label int").toPandas().sort_values("doc_id")
    bags = [np.frombuffer(x, np.float16).reshape(-1, WIDTH).astype(np.float32) for x in rows.passages]
    return fit(bags, rows.label.to_numpy(np.float32))


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score, passages, key_passage) of every document.

    ``score`` is the probability of label 1, ``key_passage`` the index of the passage with the largest attention.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textbytes.slices(batch):
                x, first = encode(part.column("text"))
                out = shared.value.forward(x, first)
                order = np.lexsort((out["share"], out["bag"]))
                key = order[first[1:] - 1] - first[:-1]
                arrays = [part.column("doc_id"), pa.array(out["p"].astype(float)), pa.array(np.diff(first).astype(np.int32)), pa.array(key.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "score", "passages", "key_passage"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {key}, score double, passages int, key_passage int")


def keep_good(docs: DataFrame, model: QualityModel, least: float) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores at least ``least``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textbytes.slices(batch):
                yield part.filter(pa.array(shared.value.forward(*encode(part.column("text")))["p"] >= least))

    return docs.mapInArrow(keep, docs.schema)
