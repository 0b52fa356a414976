"""A trie of conversations: what they share from their first turn on, and how much a cache of prefixes would save.

A node stands for the conversations that begin with the same turns; the root, at depth 0, for all. The trie is peeled
from its deepest level up: the nodes of a level are the conversations that end there together with the nodes
of the level below, cut by their last turn and grouped anew. So one pass finds the nodes and adds up all that lies below them.
Turns that a conversation shares with no other need no grouping: it joins the peeling at the first depth
where it might meet another, so that there are as many rounds as turns shared, however long the longest conversation is.

A conversation travels as its path, 24 bytes for each turn: an MD5 of role and text, and the text's size. Grouping combines
rows before the shuffle, so a first turn that all conversations share is no burden.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.scratch import Scratch

TURN_BYTES = 24


def conversation_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, turns) of each conversation; ``rows`` has conv_id, turn, role and text, one row per turn.

    Turns are ordered by ``turn``, nulls first, and those of one number by role and text. A null role or text becomes an
    empty one. Rows with a null conv_id belong to no conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.where("conv_id is not null").groupBy("conv_id").agg(turns.alias("turns"))


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """(conv_id, path) of each conversation (conv_id, turns of role and text), also of those without turns."""

    def code(turn):
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        return F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)), F.lpad(F.hex(F.octet_length(text)), 16, "0"))

    codes = F.transform(F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType)), code)
    return conversations.where("conv_id is not null").select("conv_id", F.unhex(F.array_join(codes, "")).alias("path"))


def _met(paths: DataFrame) -> DataFrame:
    """(id, met): the greatest depth at which each path equals another one, by hashes; ``paths`` has path and depth.

    A hash that two openings have in common by chance only makes ``met`` larger, which costs a round and changes nothing.
    """
    opening = F.transform(F.sequence(F.lit(1), "depth"), lambda d: F.xxhash64(F.substring("path", F.lit(1), d * TURN_BYTES)))
    openings = paths.where("depth > 0").select(F.xxhash64("path").alias("id"), F.posexplode(opening).alias("at", "opening"))
    shared = openings.groupBy("opening").agg(F.count("*").alias("n")).where("n > 1").select("opening")
    return openings.join(shared, "opening").groupBy("id").agg((F.max("at") + 1).alias("met"))


def prefix_trie(paths: DataFrame, scratch: Scratch) -> DataFrame:
    """One row per node of the trie of ``paths`` (conv_id, path); no rows without conversations.

    path; conv_id: its smallest conversation; depth: its turns; parent_conv_id; n_convs: conversations that begin with it;
    n_children; n_leaves: nodes without children from here down; saved_bytes: text that all but the first conversation
    needn't store or compute again, from here down. A conversation given twice counts twice.
    """
    cut = F.expr(f"substring(path, 1, length(path) - {TURN_BYTES})")
    ended = paths.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    ended = scratch.save("ended", ended.withColumn("length", (F.length("path") / TURN_BYTES).cast("int")))
    met = _met(ended.withColumnRenamed("length", "depth"))
    below = f"""if(n_convs = 1, 0L, (n_convs - 1) * aggregate(sequence(1, length), 0L,
        (sum, d) -> sum + if(d > depth, cast(conv(hex(substring(path, d * {TURN_BYTES} - 7, 8)), 16, 10) as long), 0L)))"""
    ended = ended.withColumn("id", F.xxhash64("path")).join(met, "id", "left").withColumn("depth", F.least(F.coalesce("met", F.lit(0)) + 1, "length"))
    ended = scratch.save("entering", ended.select("path", "length", "depth", "conv_id", "n_convs"))
    alone = ended.where("length > depth").withColumn("depth", F.explode(F.expr("sequence(depth + 1, length)")))
    last = F.expr(f"if(n_convs = 1, 0L, (n_convs - 1) * cast(conv(hex(substring(path, depth * {TURN_BYTES} - 7, 8)), 16, 10) as long))")
    alone = alone.select(
        F.expr(f"substring(path, 1, depth * {TURN_BYTES})").alias("path"), "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), "n_convs",
        (F.col("length") > F.col("depth")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"), (F.expr(below) + last).alias("saved_bytes"),
    )
    goes_on = (F.col("length") > F.col("depth")).cast("long")
    ended = ended.select(F.expr(f"substring(path, 1, depth * {TURN_BYTES})").alias("path"), "depth", "conv_id", "n_convs", goes_on.alias("n_children"), goes_on.alias("n_leaves"), F.expr(below).alias("saved_bytes"))
    deepest, nodes = ended.agg(F.max("depth")).first()[0] or 0, None
    for depth in range(deepest, -1, -1):
        found = ended.where(F.col("depth") == depth).drop("depth")
        if nodes is not None:
            found = found.union(nodes.select(cut, "conv_id", "n_convs", F.lit(1).cast("long"), "n_leaves", "saved_bytes"))
        sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
        size = F.conv(F.hex(F.expr("substring(path, length(path) - 7, 8)")), 16, 10).cast("long") if depth else F.lit(0)
        nodes = found.groupBy("path").agg(F.min("conv_id").alias("conv_id"), *sums).withColumns(
            {"n_leaves": F.greatest("n_leaves", F.lit(1)), "saved_bytes": F.col("saved_bytes") + (F.col("n_convs") - 1) * size}
        )
        nodes = scratch.save(f"nodes/depth={depth}", nodes)
    every = scratch.read("nodes", f"{', '.join(f'{c} {t}' for c, t in nodes.dtypes)}, depth int")
    parent = every.select(F.col("path").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    return every.withColumn("above", F.when(F.col("depth") > 0, cut)).join(parent, "above", "left").select(alone.columns).union(alone)


def member_digests(paths: DataFrame) -> DataFrame:
    """(path, members_sha256): a SHA-256 of the ids of the conversations that end at each path, ascending and joined by commas.

    Ids stream through the hash in order, so that memory doesn't grow with the number of equal conversations.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, running = None, None
        for batch in batches:
            done = []
            for path, rows in groupby(zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist()), lambda row: row[0]):
                ids = ",".join(str(row[1]) for row in rows).encode()
                if path == last:
                    running.update(b"," + ids)
                    continue
                if running:
                    done.append((last, running.hexdigest()))
                last, running = path, hashlib.sha256(ids)
            yield _digests(done)
        yield _digests([(last, running.hexdigest())] if running else [])

    ordered = paths.select("path", "conv_id").repartition("path").sortWithinPartitions("path", "conv_id")
    return ordered.mapInArrow(digest, "path binary, members_sha256 string")


def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], names=["path", "members_sha256"])
