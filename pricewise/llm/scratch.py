"""Intermediate tables in the folder that all executors share.

Writing a table cuts lineage: an executor lost later costs a reread, not a rerun.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricewise.sources.workspace import shared_dir


class Scratch:
    """A new folder for one run's intermediate tables."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{shared_dir(spark)}/pricewise-llm/{uuid.uuid4().hex}"
        self.saved: set[str] = set()

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Write the rows as Parquet and return them as read back."""
        rows.write.option("compression", "zstd").parquet(f"{self.root}/{name}")
        self.saved.add(name)
        return self.read(name, rows.schema)

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """A saved table, or several that were saved as ``name/<column>=<value>``."""
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")

    def drop(self, name: str) -> None:
        """Delete a table that this run saved and no longer reads."""
        self.saved.remove(name)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
