"""Near-duplicate documents: similarity sketches, banding and exact verification.

A document is its set of word shingles. Documents of the same set form a class, of
which only the one with the smallest id goes on.

- *Sketch*: every shingle is thrown into one of ``t`` bins, round after round, and a bin keeps
  the smallest value of the first round that reached it. From round ``t`` on all shingles
  go to one bin each, so that every coordinate is filled after at most ``2 t`` rounds, even
  for one shingle. Two sketches agree in a share of coordinates close to the Jaccard similarity.
- *Bands*: documents that agree on all ``ROWS`` coordinates of a band share a bucket.
  There are as many bands as leave a pair at the threshold unfound once in 100,000 times.
- *Verification*: full shingle sets decide every link. Members of a bucket are first compared with
  its hub alone, the member that shares most buckets, and then with a few members close to the hub. This connects
  groups of copies in linear time.
- *Rest*: let x lie outside the component of its hub h, and be linked to y. Then x and y have more in common than x and h,
  unless y is smaller than h. What they share within h is at most what either shares with h, so the sizes tell how many
  shingles outside h they must share. Only buckets that still hold several components look for such pairs, by x's rarest
  shingles outside h, or by size alone where no shingle outside h is needed. This finds every link between components.

Results are components, so links within one component need not all be tested.
Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.llm import textbytes
from pricewise.llm.components import components
from pricewise.llm.scratch import Scratch

ROWS = 5
MISSED = 1e-5
FILTER_SLOTS = 1 << 22
MORE_HUBS = 6


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in ascending order, and where each text's set starts (with the total at the end)."""
    words, first = textbytes.words(texts)
    sets = [np.unique(textbytes.shingles(words[a:b], length)) for a, b in zip(first[:-1], first[1:])]
    return np.concatenate(sets) if sets else words, np.cumsum([0, *map(len, sets)])


def sketches(values: np.ndarray, first: np.ndarray, t: int) -> np.ndarray:
    """One row of ``t`` coordinates per set; an empty set's are all the same."""
    sizes = np.diff(first)
    of = np.repeat(np.arange(len(sizes)), sizes)
    out = np.full((len(sizes), t), 2**64 - 1, np.uint64)
    cells, open_sets = out.reshape(-1), sizes > 0
    for turn in range(2 * t):
        active = open_sets[of]
        if not active.all():
            of, values = of[active], values[active]
        if not len(of):
            break
        thrown = textbytes.mix(values + np.uint64((turn * 0xA24BAED4963EE407 + 1) % 2**64))
        bins = (thrown >> np.uint64(32)) % np.uint64(t) if turn < t else np.uint64(turn - t)
        value = np.uint64(turn << 32) | (thrown & np.uint64(0xFFFFFFFF))
        np.minimum.at(cells, of * t + bins.astype(np.int64), value)
        open_sets &= (out == 2**64 - 1).any(1)
    return out


def n_bands(percent: int) -> int:
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** ROWS))


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs``.

    Two documents are linked if their sets of ``words``-word shingles have a Jaccard similarity of at least
    ``percent`` hundredths; ``component_id`` is the smallest doc_id reachable by links. A shorter text is one
    shingle; a text without words, or a null id, is linked with nothing. Rows that share a doc_id and a text are one document.
    """
    scratch, bands = Scratch(docs.sparkSession), n_bands(percent)
    key = docs.schema["doc_id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textbytes.slices(batch):
                sets, first = shingle_sets(part.column("text"), words)
                coordinates = sketches(sets, first, ROWS * bands).reshape(-1, bands, ROWS)
                band = np.broadcast_to(np.arange(bands, dtype=np.uint64), coordinates.shape[:2])
                for i in range(ROWS):
                    band = textbytes.mix(band * np.uint64(0x9FB21C651E98DF25) + coordinates[:, :, i])
                sums = [np.diff(np.append(np.uint64(0), np.cumsum(textbytes.mix(sets ^ np.uint64(seed))))[first]) for seed in (1, 2)]
                lists = pa.ListArray.from_arrays(np.arange(part.num_rows + 1, dtype=np.int32) * bands, pa.array(band.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(first)), *(pa.array(x.view(np.int64)) for x in sums), lists], names=["doc_id", "n_shingles", "sum1", "sum2", "bands"])

    rows = scratch.save("sketches", docs.select("doc_id", "text").mapInArrow(sketch, f"doc_id {key}, n_shingles long, sum1 long, sum2 long, bands array<long>"))
    same = ["n_shingles", "sum1", "sum2"]
    classes = scratch.save("classes", rows.where("doc_id is not null and n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id"), F.min("bands").alias("bands")))
    member = classes.select("id", F.explode("bands").alias("bucket"))
    full = scratch.save("buckets", member.join(member.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "bucket"))
    shared = full.groupBy("id").agg(F.sum("size").alias("shared"))
    hubs = full.join(shared, "id").groupBy("bucket").agg(F.max(F.struct("shared", "id"))["id"].alias("hub"))
    spokes = scratch.save("spokes", full.join(hubs, "bucket").select("hub", "id").distinct())

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textbytes.slices(batch):
                part = part.filter(pa.array(wanted.value[part.column("slot").to_numpy()]))
                sets, first = shingle_sets(part.column("text"), words)
                lists = pa.ListArray.from_arrays(first.astype(np.int32), pa.array(sets.view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], names=["id", "shingles"])

    slot = lambda id: F.pmod(F.xxhash64(id), F.lit(FILTER_SLOTS)).cast("int").alias("slot")
    wanted = np.zeros(FILTER_SLOTS, bool)  # of fixed size; a set it lets through by chance does no harm
    wanted[shared.select(slot("id")).distinct().toPandas().slot.to_numpy(np.int64)] = True
    wanted = docs.sparkSession.sparkContext.broadcast(wanted)
    sets = docs.where("doc_id is not null").select("doc_id", "text", slot("doc_id")).mapInArrow(sets_of, f"id {key}, shingles array<long>")
    sets = scratch.save("sets", sets.dropDuplicates(["id"]))
    scratch.drop("buckets")

    def compared(pairs: DataFrame, a: str, b: str) -> DataFrame:
        sized = pairs.join(sets.toDF(a, "of_a"), a).join(sets.toDF(b, "of_b"), b)
        return sized.withColumns({"n_a": F.size("of_a"), "n": F.size("of_b"), "common": F.size(F.array_intersect("of_a", "of_b"))})

    linked = F.col("common") * (100 + percent) >= (F.col("n_a") + F.col("n")) * percent
    spokes = scratch.save("compared", compared(spokes, "hub", "id").select("hub", "id", "n", "common", linked.alias("linked")))
    links = spokes.where("linked and id != hub").select(F.col("hub").alias("a"), F.col("id").alias("b"))
    near_hub = F.col("common") * 100 >= F.col("n") * 97
    more = spokes.where("linked and id != hub").groupBy("hub").agg(F.array(*(F.max(F.struct(near_hub, F.xxhash64("id", F.lit(i)), "id"))["id"] for i in range(MORE_HUBS))).alias("more"))
    second = spokes.where("not linked").join(more, "hub").select(F.explode("more").alias("a"), F.col("id").alias("b")).where("a != b").distinct()
    links = links.union(scratch.save("second", compared(second, "a", "b").where(linked).select("a", "b")))
    label = components(links, scratch, "stars")

    spokes = spokes.join(label.toDF("id", "label"), "id", "left").withColumn("label", F.coalesce("label", "id"))
    of_hub = F.max(F.when(F.col("id") == F.col("hub"), F.struct("label", "n"))).alias("of_hub")
    mixed = spokes.groupBy("hub").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.min("n").alias("least"), of_hub).where("low != high")
    smallest = F.greatest("least", F.ceil(F.col("n") * percent / 100))  # set that x can be linked to
    lacks = F.ceil((F.col("n") + smallest) * percent / (100 + percent)) - F.col("common")
    seeks, small = F.col("label") != F.col("of_hub.label"), F.col("n") < F.col("of_hub.n")
    rest = scratch.save("rest", spokes.join(mixed, "hub").select("hub", "id", "n", "common", "label", seeks.alias("seeks"), small.alias("small"), lacks.alias("lacks")))
    outside = compared(rest, "hub", "id").select("hub", "id", "n", "common", "label", "seeks", "lacks", F.explode(F.array_except("of_b", "of_a")).alias("shingle"))
    outside = scratch.save("outside", outside)
    rare = outside.join(outside.groupBy("hub", "shingle").agg(F.count("*").alias("seen")).where("seen > 1"), ["hub", "shingle"], "left")
    rank = F.row_number().over(Window.partitionBy("hub", "id").orderBy(F.desc(F.coalesce("seen", F.lit(1))), "shingle"))  # how many shingles are as common or more so
    sought = rare.where("seeks").withColumn("rank", rank).where("rank >= lacks and seen > 1")
    other = [F.col(c).alias(f"other_{c}") for c in ("id", "n", "common", "label")]
    can_link = lambda outside: F.expr(f"label != other_label and ({outside} + least(common, other_common)) * {100 + percent} >= (n + other_n) * {percent}")
    found = sought.join(outside.select("hub", "shingle", *other), ["hub", "shingle"]).where(can_link("rank"))
    close = rest.where("seeks and lacks <= 0").join(rest.where("small").select("hub", *other), "hub").where(can_link("0"))
    pairs = found.select("id", "other_id").union(close.select("id", "other_id")).select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()
    more = scratch.save("links", compared(pairs, "a", "b").where(linked).select("a", "b"))
    label = components(label.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more), scratch)
    for name in ("sets", "spokes", "compared", "second", "rest", "outside", "links"):
        scratch.drop(name)

    of_class = classes.join(label.toDF("id", "component"), "id", "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    out = rows.drop("bands").join(of_class, same, "left").withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
    return out.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
