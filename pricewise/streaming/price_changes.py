"""A feed of price changes from the live price log.

The log repeats a run of earlier lines after a scorer restart. Such a line equals an earlier one in everything but its
number, its timestamp included, so it is looked up only among the earlier lines of its day.

Between micro-batches two things are kept: a digest of each line, by day, and each product's last price. The latter
lies in two folders that take turns, so that a micro-batch that is repeated after a stop finds the state that it started from.
Lines reach the stream in the order in which they were written; within a micro-batch their order doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINE = "digest binary, line_no bigint, product_id bigint, timestamp string, price double, day string"
LAST = "product_id bigint, line_no bigint, price double"
CHANGE = "line_no bigint, product_id bigint, timestamp string, old_price double, new_price double"
BLOCK_LINES = 1_000_000  # of the log, that one task puts in order for one product


def priced_lines(log: DataFrame) -> DataFrame:
    """Each distinct line with a recommended price once, under its lowest number."""
    others = sorted(c for c in log.columns if c != "line_no")
    lines = log.where("recommended_price is not null and not isnan(recommended_price)")
    digest = F.unhex(F.sha2(F.to_json(F.struct(*others)), 256))
    day = F.coalesce(F.nullif(F.regexp_extract("timestamp", r"^\d{4}-\d{2}-\d{2}", 0), F.lit("")), F.lit("none"))
    lines = lines.select(digest.alias("digest"), "line_no", "product_id", "timestamp", F.col("recommended_price").alias("price"), day.alias("day"))
    return lines.groupBy("digest", "product_id", "timestamp", "price", "day").agg(F.min("line_no").alias("line_no"))


def price_changes(lines: DataFrame, last: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The changes that new lines make to the ``last`` price of each product, and the last prices after them.

    A product's lines are put in order in blocks, and a block's first line is compared with the last one before the block, so
    that a product with a large part of all lines is spread over tasks.
    """
    block = F.floor(F.col("line_no") / BLOCK_LINES)
    ends = lines.groupBy("product_id", block.alias("block")).agg(F.max(F.struct("line_no", "price")).alias("end"))
    ends = ends.union(last.select("product_id", F.lit(-1).cast("long"), F.struct("line_no", "price")))
    before = ends.select("product_id", "block", F.lag("end.price").over(Window.partitionBy("product_id").orderBy("block")).alias("before"))
    inside = F.lag("price").over(Window.partitionBy("product_id", "block").orderBy("line_no"))
    old = lines.withColumn("block", block).withColumn("inside", inside).join(before, ["product_id", "block"]).withColumn("old_price", F.coalesce("inside", "before"))
    changes = old.where("old_price is null or old_price != price").select("line_no", "product_id", "timestamp", "old_price", F.col("price").alias("new_price"))
    return changes, ends.groupBy("product_id").agg(F.max("end").alias("end")).select("product_id", "end.*")
