"""Labelled training rows: which rows may be learned from, and a bounded sample of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def fold(key: str | Column) -> Column:
    """Fold 0 to 4 of a row: CRC-32 of its id's decimal text, modulo 5."""
    return F.crc32(F.col(key).cast("string") if isinstance(key, str) else key.cast("string")) % FOLDS


def bounded_sample(labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """(doc_id, label) of at most ``max_rows`` labelled documents, drawn by a hash of the id.

    A document with several labels counts once, with the largest; null ids and labels are left out.
    """
    return (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
