"""Near-duplicate embeddings by search on a robust-pruned flat graph.

1. Equal vectors form a class with one representative and its number of copies.
2. Centroids of a bounded sample cut the space into shards; every representative joins the shards of its
   ``OVERLAP`` nearest centroids, the nearest being its home.
3. Each shard links its members to near neighbours, leaving out a neighbour that a closer one leads
   to (robust pruning). A vector's lists from all its shards are united.
4. Each member searches its shards: greedily from the shard's medoid, and outwards from its own place
   over all neighbours in range. Cosines in double precision decide every link.
   A link counts only in the home of the vector found, hence once.

A shard of more than ``PART`` members is dealt into parts, and every part of members searches every part, in a
task each. Tasks return counts and the components they see, never pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.components import components
from pricewise.llm.scratch import Scratch

OVERLAP = 6
PART = 3_000
SHARD = 1_500  # representatives per centroid aimed at
MAX_CENTROIDS = 2_048
SAMPLE = 20_000
DEGREE = 24
SLACK = 0.05  # the search also passes through vectors this much below the threshold


def unit(vectors) -> np.ndarray:
    x = np.stack(list(vectors)).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def centroids(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means."""
    centre = x[np.random.default_rng(5).permutation(len(x))[:k]]
    for _ in range(rounds):
        nearest = np.argmax(x @ centre.T, axis=1)
        sums = np.zeros_like(centre)
        np.add.at(sums, nearest, x)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centre = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centre)
    return centre


def pruned_graph(x: np.ndarray, alpha: float = 1.2, block: int = 500) -> np.ndarray:
    """Neighbours of each vector, nearest first, -1 where pruned.

    Candidates are the ``DEGREE`` nearest vectors and ever sparser ones of the ranks beyond, so that
    tight groups of more than ``DEGREE`` vectors stay in one piece.
    """
    ranks = np.unique(np.append(np.arange(DEGREE), (DEGREE * 1.25 ** np.arange(1, 40)).astype(int)))
    ranks = ranks[ranks < len(x) - 1]
    out = np.full((len(x), max(len(ranks), 1)), -1)
    for start in range(0, len(x) if len(ranks) else 0, block):
        sims = x[start : start + block] @ x.T
        sims[np.arange(len(sims)), start + np.arange(len(sims))] = -2
        near = np.argsort(-sims, axis=1, kind="stable")[:, ranks]
        gap = 1 - np.take_along_axis(sims, near, 1)
        between = 1 - np.einsum("ijd,ikd->ijk", x[near], x[near])
        kept = np.ones(near.shape, bool)
        for j in range(1, len(ranks)):
            kept[:, j] = ~(kept[:, :j] & (alpha * between[:, :j, j] < gap[:, [j]])).any(1)
        out[start : start + block] = np.where(kept, near, -1)
    return out


def range_search(x: np.ndarray, graph: list[np.ndarray], queries: np.ndarray, own: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) with a cosine of at least ``threshold``; ``own`` is a query's place in the graph or -1."""
    sizes = np.array([len(g) for g in graph])
    first, flat = np.cumsum(sizes) - sizes, np.concatenate(graph).astype(np.int64)
    seen = np.zeros((len(queries), len(x)), bool)
    everyone = np.arange(len(queries))
    best = np.full(len(queries), int(np.argmax(x @ x.mean(0))))
    best_sim = np.einsum("ij,ij->i", queries, x[best])
    moving = everyone
    while len(moving):  # greedy walk: to the nearest neighbour while that is nearer
        n = sizes[best[moving]]
        moving, n = moving[n > 0], n[n > 0]
        if not len(moving):
            break
        starts = np.cumsum(n) - n
        of = np.repeat(moving, n)
        to = flat[np.arange(n.sum()) - np.repeat(starts, n) + np.repeat(first[best[moving]], n)]
        sims = np.einsum("ij,ij->i", queries[of], x[to])
        top = np.maximum.reduceat(sims, starts)
        at_top = np.flatnonzero(sims == np.repeat(top, n))
        chosen = to[at_top[np.searchsorted(at_top, starts)]]
        better = top > best_sim[moving] + 1e-12
        moving = moving[better]
        best[moving], best_sim[moving] = chosen[better], top[better]
    query, node = np.concatenate([everyone, everyone[own >= 0]]), np.concatenate([best, own[own >= 0]])
    found = []
    while len(query):
        fresh = np.unique(query * len(x) + node)
        fresh = fresh[~seen.reshape(-1)[fresh]]
        seen.reshape(-1)[fresh] = True
        query, node = fresh // len(x), fresh % len(x)
        sims = np.concatenate([np.einsum("ij,ij->i", queries[query[i : i + 200_000]], x[node[i : i + 200_000]]) for i in range(0, len(query), 200_000)] or [np.zeros(0)])
        hit = sims >= threshold
        found.append((query[hit], node[hit]))
        through = sims >= threshold - SLACK
        query, node = query[through], node[through]
        n = sizes[node]
        query, node = np.repeat(query, n), flat[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[node], n)]
    return np.concatenate([q for q, _ in found]), np.concatenate([v for _, v in found])


def near_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of each row of ``vectors`` (vec_id, embedding).

    Null and zero vectors, those with null or non-finite components, and those not of the table's most
    common length are linked with nothing.
    """
    spark, scratch = vectors.sparkSession, Scratch(vectors.sparkSession)
    finite = F.forall("embedding", lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False))) & F.exists("embedding", lambda v: v != 0)
    rows = vectors.select("vec_id", "embedding")
    length = rows.where(finite).groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = F.coalesce(finite & (F.size("embedding") == (length.n if length else -1)) & F.col("vec_id").isNotNull(), F.lit(False))
    classes = scratch.save("classes", rows.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    total = classes.count()
    k = min(MAX_CENTROIDS, max(1, total // SHARD))
    sample = classes.orderBy(F.xxhash64("id")).limit(SAMPLE).select("embedding").toPandas()
    centre = centroids(unit(sample.embedding), k) if total else np.zeros((1, 1))

    def assign(frames):
        for frame in frames:
            if len(frame):
                sims = unit(frame.embedding) @ centre.T
                shards = np.argsort(-sims, axis=1, kind="stable")[:, : min(OVERLAP, k)]
                yield frame.assign(shards=list(shards.astype(np.int32)))

    dealt = classes.mapInPandas(assign, "embedding array<float>, id long, copies long, shards array<int>")
    dealt = dealt.select("id", "copies", "embedding", F.posexplode("shards").alias("rank", "shard"))
    dealt = scratch.save("shards", dealt)
    parts = dealt.groupBy("shard").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    dealt = dealt.join(parts, "shard").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        ids, graph = frame.id.to_numpy(), pruned_graph(unit(frame.embedding))
        a, b = np.nonzero(graph >= 0)[0], graph[graph >= 0]
        a, b = np.concatenate([a, b]), np.concatenate([b, a])  # links lead both ways, so that every vector can be reached
        order = np.argsort(a, kind="stable")
        return pd.DataFrame({"id": ids, "near": np.split(ids[b[order]], np.searchsorted(a[order], np.arange(1, len(ids))))})

    lists = dealt.groupBy("shard", "part").applyInPandas(build, "id long, near array<long>")
    lists = scratch.save("lists", lists.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")))
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    member = dealt.join(lists, "id")
    target = member.select("shard", F.col("part").alias("of"), others.alias("by"), F.lit(True).alias("target"), "id", "copies", "embedding", "near", (F.col("rank") == 0).alias("home"))
    query = dealt.select("shard", others.alias("of"), F.col("part").alias("by"), F.lit(False), "id", "copies", "embedding", F.lit(None), F.lit(False))

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("id", kind="stable")
        targets, queries = frame[frame.target], frame[~frame.target]
        if not len(targets) or not len(queries):
            return pd.DataFrame({"id": [], "links": [], "label": []})
        ids, asked = targets.id.to_numpy(), queries.id.to_numpy()
        place = lambda wanted: (lambda at: np.where(ids[at] == wanted, at, -1))(np.minimum(np.searchsorted(ids, wanted), len(ids) - 1))
        graph = [(lambda p: p[p >= 0])(place(near)) for near in targets.near]
        q, t = range_search(unit(targets.embedding), graph, unit(queries.embedding), place(asked), threshold)
        q, t = q[asked[q] != ids[t]], t[asked[q] != ids[t]]
        links = np.bincount(q, targets.copies.to_numpy()[t] * targets.home.to_numpy()[t].astype(bool), minlength=len(asked))
        nodes = np.unique(np.concatenate([asked, ids]))
        a, b = np.searchsorted(nodes, asked[q]), np.searchsorted(nodes, ids[t])
        label, before = np.arange(len(nodes)), None
        while before is None or (label != before).any():
            before = label.copy()
            np.minimum.at(label, a, before[b])
            np.minimum.at(label, b, before[a])
            label = label[label]
        counted = np.zeros(len(nodes), np.int64)
        counted[np.searchsorted(nodes, asked)] = links
        return pd.DataFrame({"id": nodes, "links": counted, "label": nodes[label]})

    found = target.union(query).groupBy("shard", "of", "by").applyInPandas(search, "id long, links long, label long")
    found = scratch.save("found", found.where("links > 0 or id != label"))
    label = components(found.select(F.col("id").alias("a"), F.col("label").alias("b")), scratch)
    per_class = classes.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(label, "id", "left")
    per_class = per_class.select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    linked = rows.where(usable).join(per_class, "embedding").select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
