"""From raw documents to packed training sequences.

``STAGES`` are applied in order; each result is written as a table and read again by the next stage. A
stage takes the session, the documents so far and the data folder, which holds the quality labels. All
but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm import exact_dedup, mixing, near_dedup, packing, quality
from pricewise.llm.queries import MIX_WEIGHTS, mix_levels
from pricewise.llm.scratch import Scratch

MIN_QUALITY = 0.3


def _wrapped(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that a stage reads, and all but the text in a struct, where no name can clash with the stage's own."""
    return docs.select(*used, F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("document"))


def _unwrapped(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.select(*(F.col("text") if c == "text" else F.col(f"document.`{c}`") for c in docs.columns))


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score is at least ``MIN_QUALITY``; the classifier learns from the folder's labels."""
    model = quality.learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.keep_good(docs, model, MIN_QUALITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return _unwrapped(exact_dedup.mark_copies(_wrapped(docs, "doc_id", "text")).where("kept"), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return docs.join(near_dedup.near_copies(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in the target proportions, some of them repeated."""
    return _unwrapped(mixing.repeated(mixing.mix(_wrapped(docs, "doc_id", "text", "lang", "source"), mix_levels(), MIX_WEIGHTS)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of 1,024 ids, one row per piece of a document."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", drop_poor),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Packed pieces of the folder's documents after all stages."""
    scratch, docs = Scratch(spark), spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.save(name.replace(" ", "-"), stage(spark, docs, folder))
    return docs
