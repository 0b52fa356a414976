"""Mixing sources to target weights by hierarchical budgets.

A document's values in the ``levels`` columns are its path in a tree, say form, language and source. The
token budget flows from the root down: every node splits its budget among its children by
their weights. A child can take at most ``max_epochs`` times its tokens; what it can't use
goes to its siblings by their weights, and only what all siblings together can't use
stays with their parent's siblings, since a node's limit is the sum of its leaves'.

A leaf spends its budget on whole epochs and a prefix of one more, in an order drawn
from a seed and the epoch's number. The prefix's end is found in two steps, among
2**16 hash buckets and then inside one of them, so no leaf is ever sorted as a whole.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.llm.scratch import Scratch

BUCKETS = 1 << 16


def word_count(text: str = "text") -> Column:
    """Words of a text plus one for its end."""
    return (F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")) + 1).cast("long")


def leaf_budgets(supply: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], share: float, max_epochs: int) -> DataFrame:
    """``supply`` (level columns, tokens) with each leaf's budget in tokens.

    ``weights`` maps a level and its values to weights; other values of such a level have weight 1, so an empty
    mapping weighs all its values equally.
    At a level without weights, children count by their tokens.
    """
    limits = supply.withColumn("limit", F.col("tokens").cast("double") * max_epochs)
    root = limits.agg(F.least(F.sum("tokens") * share, F.sum("limit")).alias("budget"))
    budgets, path = root, []
    for level in levels:
        parents, path = path, [*path, level]
        given = weights.get(level)
        weight = F.col("limit") if given is None else F.coalesce(*(F.when(F.col(level) == value, float(w)) for value, w in given.items()), F.lit(1.0))
        nodes = limits.groupBy(*path).agg(F.sum("limit").alias("limit")).withColumn("weight", weight)
        nodes = nodes.join(budgets, parents) if parents else nodes.join(F.broadcast(budgets))
        family = Window.partitionBy(*parents)
        by_need = family.orderBy(F.try_divide("limit", "weight").asc_nulls_last(), level)
        before = F.coalesce(F.sum("limit").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        open_weight = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("full", (F.col("weight") > 0) & (F.col("limit") * open_weight <= (F.col("budget") - before) * F.col("weight")))
        left = F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(family), F.lit(0.0))
        others = F.sum(F.when(~F.col("full"), F.col("weight"))).over(family)
        part = F.coalesce(F.try_divide(left * F.col("weight"), others), F.lit(0.0))
        nodes = nodes.withColumn("share", F.when(F.col("full"), F.col("limit")).otherwise(F.least("limit", part)))
        budgets = nodes.select(*path, F.col("share").alias("budget"))
    return supply.join(budgets, list(levels))


def mix(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, Mapping[str, float]], share: float = 1.0, max_epochs: int = 4, seed: int = 0) -> DataFrame:
    """All rows and columns of ``docs``, with ``copies``: how often the mixture holds the document. It replaces a column of that name.

    ``levels`` names the tree's levels from the top and gives their columns; a null is a branch of its own. ``share`` is
    the mixture's size as a part of all tokens. The document at which a leaf's budget ends is taken if half of it fits.
    Words are counted once, into a table without the texts, from which the budgets and their ends are found.
    """
    names = [f"level {name}" for name in levels]
    values = [F.coalesce(column.cast("string"), F.lit("(none)")).alias(n) for n, column in zip(names, levels.values())]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.drop("copies").columns)).alias("row"), *values)
    sizes = Scratch(docs.sparkSession).save("sizes", docs.select(F.struct("doc_id").alias("row"), word_count().alias("tokens"), *values))
    supply = sizes.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    plan = leaf_budgets(supply, names, {f"level {k}": v for k, v in weights.items()}, share, max_epochs)
    plan = plan.select(*names, F.floor(F.col("budget") / F.col("tokens")).alias("epochs"), (F.col("budget") % F.col("tokens")).alias("rest"))
    draw = F.xxhash64("row.doc_id", F.lit(seed), "epochs")
    drawn, counted = (x.join(plan, names).withColumn("draw", draw).withColumn("bucket", F.pmod("draw", F.lit(BUCKETS))) for x in (rows, sizes))
    sums = counted.groupBy(*names, "bucket").agg(F.sum("tokens").alias("in_bucket"), F.first("rest").alias("of_leaf"))
    upto = F.sum("in_bucket").over(Window.partitionBy(*names).orderBy("bucket"))
    cuts = sums.withColumn("upto", upto).where("upto > of_leaf").groupBy(*names).agg(
        F.min(F.struct("bucket", (F.col("of_leaf") - F.col("upto") + F.col("in_bucket")).alias("left"))).alias("cut")
    )
    drawn = drawn.join(cuts, names, "left")
    at_cut = F.coalesce(F.col("bucket") == F.col("cut.bucket"), F.lit(False))
    order = Window.partitionBy(*names, "bucket").orderBy("draw", "row.doc_id").rowsBetween(Window.unboundedPreceding, 0)
    split = drawn.where(at_cut).withColumn("tokens", word_count("row.text")).withColumn("taken", F.sum("tokens").over(order) - F.col("tokens") / 2 <= F.col("cut.left"))
    whole = drawn.where(~at_cut).withColumn("taken", F.coalesce(F.col("bucket") < F.col("cut.bucket"), F.lit(True)))
    return split.drop("tokens").union(whole).select("row.*", (F.col("epochs") + F.col("taken").cast("long")).alias("copies"))


def repeated(mixed: DataFrame) -> DataFrame:
    """The mixture itself: every row as often as ``copies`` says, without that column."""
    times = mixed.withColumn("copies", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
    return times.drop("copies")
