"""Unigram baseline: each word's smoothed share of the training words, summed over a text.

Words seen at least once in ``2**HEAD_BITS`` training words number at most
``2**HEAD_BITS``; their counts are broadcast and summed where the texts are. Only rarer words
are joined with their counts, and none of those is frequent enough to make a partition large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm import textbytes
from pricewise.llm.scratch import Scratch

HEAD_BITS = 20
END = 1  # stands for the end of a text among the words' hashes


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, first = textbytes.words(texts)
    return np.insert(words.view(np.int64), first[1:], END), first + np.arange(len(first))


def base_scores(docs: DataFrame, training: DataFrame, scratch: Scratch) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score) of each row; tokens are the words and one end per text."""
    key = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for part in textbytes.slices(batch, limit=4 * textbytes.SLICE_BYTES):
                new, n = np.unique(_tokens(part.column("text"))[0], return_counts=True)
                words, row = np.unique(np.concatenate([words, new]), return_inverse=True)
                counts = np.bincount(row, np.concatenate([counts, n])).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], names=["word", "n"])

    counts = scratch.save("words", training.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    scale = float(np.log10(total + 0.5 * (distinct + 1)))
    frequent = F.col("n") >= total / 2**HEAD_BITS
    head = counts.where(frequent).toPandas().sort_values("word")
    head = docs.sparkSession.sparkContext.broadcast((np.append(head.word.to_numpy(np.int64), 2**63 - 1), np.append(np.log10(head.n.to_numpy(float) + 0.5), 0)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, logs = head.value
        for batch in batches:
            for part in textbytes.slices(batch):
                tokens, first = _tokens(part.column("text"))
                distinct, which = np.unique(tokens, return_inverse=True)
                place = np.searchsorted(words[:-1], distinct)
                hit = words[place] == distinct
                known = hit[which]
                sums = textbytes.text_sums(np.where(hit, logs[place], 0.0)[which], first)
                of = np.repeat(np.arange(part.num_rows), np.diff(first))[~known]
                edges = np.searchsorted(of, np.arange(part.num_rows + 1)).astype(np.int32)
                rare = pa.ListArray.from_arrays(edges, pa.array(tokens[~known]))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(first)), pa.array(textbytes.text_sums(known, first)), pa.array(sums), rare], names=["doc_id", "n_tokens", "n_known", "logs", "rare"])

    looked = docs.select("doc_id", "text").mapInArrow(look_up, f"doc_id {key}, n_tokens long, n_known long, logs double, rare array<long>")
    looked = scratch.save("looked-up", looked.withColumn("row", F.monotonically_increasing_id()))
    rare = looked.select("row", F.explode("rare").alias("word")).join(counts.where(~frequent), "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 0.5) - F.lit(float(np.log10(0.5)))).alias("more_logs"))
    known = F.col("n_known") + F.coalesce("more_known", F.lit(0))
    unseen = F.size("rare") * F.lit(float(np.log10(0.5)))
    return looked.join(rare, "row", "left").select(
        "doc_id", "n_tokens", known.alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + unseen + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * scale).alias("base_score"),
    )
