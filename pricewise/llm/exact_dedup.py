"""Exact duplicates by distributed MSD radix partitioning.

Documents are split into groups by their first bytes, every group of several by
the bytes that follow, and so on, until a group holds one document or its
documents have ended. Texts in one group are then equal byte for byte; no digest
decides. Each round takes a run of bytes ``GROWTH`` times as long as the last, so
the longest text needs only a few rounds, and only documents that still share
every byte with another take part in it.

A round's groups are counted with map-side partial sums, so a text that a third
of all rows repeat adds one partial row per task. Rows then join their group's
count, where adaptive execution splits a large group over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.scratch import Scratch

FIRST_BYTES = 64
GROWTH = 64


def mark_copies(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """All rows and columns of ``docs``, with keep_id, group_size and kept.

    ``keep_id`` is the largest doc_id among documents of equal text, and ``kept``
    marks the one row that stays; of rows that share even the doc_id, one stays.
    Columns of ``docs`` with these names are replaced. A null text equals an empty one. With ``keep_text`` false the text column is
    left out, so that it is stored only while it is compared.
    """
    scratch = Scratch(docs.sparkSession)
    docs = docs.drop("keep_id", "group_size", "kept")
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    rows = docs.select(
        F.struct(*others).alias("row"), "text", F.monotonically_increasing_id().alias("tag"),
        F.lit(0).cast("long").alias("group"), F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"),
    )
    rows = scratch.save("tagged", rows)  # a shuffled input could be tagged differently when it is computed again
    done, start, width, level = [], 0, FIRST_BYTES, 0
    while True:
        run = F.substring(F.coalesce("text", F.lit("")).cast("binary"), start + 1, width)
        rows = rows.select("row", "text", "tag", "n_bytes", "group", run.alias("run"))
        groups = (
            rows.groupBy("group", "n_bytes", "run")
            .agg(F.max(F.struct(F.col("row.doc_id").alias("id"), "tag")).alias("last"), F.count("*").alias("size"))
            .where("size > 1")
        )
        end = start + width
        text = F.col("text") if keep_text else F.when((F.col("n_bytes") > end) & F.col("size").isNotNull(), F.col("text"))
        split = rows.join(groups, ["group", "n_bytes", "run"], "left").select(
            "row", text.alias("text"), "tag", "n_bytes",
            F.coalesce("last.tag", "tag").alias("group"),
            F.when(F.col("size").isNull(), F.col("row.doc_id")).otherwise(F.col("last.id")).alias("keep_id"),
            F.coalesce("size", F.lit(1)).alias("size"),
        )
        saved = scratch.save(f"level={level}", split)
        if not level:
            scratch.drop("tagged")
        shared = (F.col("size") > 1) & (F.col("n_bytes") > end)
        done.append(saved.where(~shared))
        rows = saved.where(shared)
        if rows.isEmpty():
            break
        start, width, level = end, width * GROWTH, level + 1
    out = done[0]
    for part in done[1:]:
        out = out.union(part)
    columns = [F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if keep_text or c != "text"]
    return out.select(*columns, "keep_id", F.col("size").alias("group_size"), (F.col("group") == F.col("tag")).alias("kept"))
