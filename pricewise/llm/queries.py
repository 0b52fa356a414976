"""Jobs over a data folder that apply the operators of this package to its whole tables.

Each takes ``(spark, folder)``, reads ``<folder>/<table>.parquet`` and returns one row per document,
vector, page or piece, as its docstring says.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm import byte_model, exact_dedup, mixing, near_dedup, packing, passage_graph, quality, repeats, toxicity, url_trust, vector_graph, word_rates
from pricewise.llm.labelled import fold
from pricewise.llm.scratch import Scratch

#: Part of the mixture that each language gets within a form of text, others counting as 1, and equal parts for the
#: sources of a language, so that no large source dominates it.
MIX_WEIGHTS = {"lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}, "source": {}}

URL_RULES = (
    url_trust.Rule("allow", "com/"),
    url_trust.Rule("block", "example.com/en/"),
    url_trust.Rule("allow", "www.example.com/en/"),
    url_trust.Rule("block", "net/es/"),
    url_trust.Rule("block", "net/fr/"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _judged(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select(
        "doc_id", (fold("doc_id") == 0).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"), "passages",
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score, decision at 0.5 and significant toxic passages of every document; fold 0 is never learned from."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.learn(docs, labels.where(fold("doc_id") != 0))
    return _judged(toxicity.toxic_passages(docs, model), 0.5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and decision at 0.3 of every document; fold 0 is never learned from."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = quality.learn(docs, labels.where(fold("doc_id") != 0))
    return _judged(quality.quality_scores(docs, model), 0.3)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document and the row that stays, with the text's SHA-256."""
    docs = table(spark, folder, "documents")
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    marked = exact_dedup.mark_copies(docs.select("doc_id", "text", digest.alias("text_sha256")), keep_text=False)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into sequences of 1,024 tokens, with a checksum of each piece's ids.

    The environment variable TOKENIZER_DIR names the folder of vocabulary files.
    """
    pieces = packing.pack(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", F.col("size").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document: three-word shingles, similarity of at least 0.85."""
    return near_dedup.near_copies(table(spark, folder, "documents"), words=3, percent=85)


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under the byte model and under word rates; fold 1 is never learned from."""
    docs, scratch = table(spark, folder, "documents"), Scratch(spark)
    training = docs.where(~F.coalesce(fold("doc_id") == 1, F.lit(False)))
    rows = scratch.save("documents", byte_model.sliced(docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())))
    texts = rows.select("slice", F.col("row").alias("doc_id"), "text")  # ids can be null or repeated
    scores = byte_model.sliced_scores(texts, training, scratch).select("doc_id", "score")
    scores = word_rates.base_scores(texts, training, scratch).join(scores, "doc_id").withColumnRenamed("doc_id", "row")
    return rows.select("row", "doc_id").join(scores, "row").select(
        "doc_id", F.coalesce(fold("doc_id") == 1, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def mix_levels() -> dict[str, Column]:
    """The mixture's tree: form of text by length, then language, then source."""
    size = F.coalesce(F.length("text"), F.lit(0))
    return {"form": F.when(size < 1_000, "note").when(size < 10_000, "article").otherwise("long read"), "lang": F.col("lang"), "source": F.col("source")}


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often every document occurs in a mixture of the corpus's size with the target weights of languages and sources."""
    docs = table(spark, folder, "documents")
    mixed = mixing.mix(docs, mix_levels(), MIX_WEIGHTS)
    return mixed.select("doc_id", "lang", "source", mix_levels()["form"].alias("form"), mixing.word_count().alias("n_tokens"), "copies")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    return url_trust.judge(table(spark, folder, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding at a cosine of at least 0.95."""
    return vector_graph.near_vectors(table(spark, folder, "embeddings"), 0.95)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that lie in 100-byte strings seen earlier, and a digest of what is left."""
    left = repeats.remove_repeats(table(spark, folder, "documents"), 100)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in runs of 20 words seen earlier, and a digest of the words left."""
    left = passage_graph.remove_passages(table(spark, folder, "documents"), 20)
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
