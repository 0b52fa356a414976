"""Where jobs write their stage outputs, models and stream checkpoints.

Outputs go under a shared folder that every executor can reach: the session
setting ``pricewise.work.dir`` if given, else ``spark.checkpoint.dir``, else the
warehouse folder.  Spark's own checkpoints go there too unless the session has
another place for them.  Each data folder gets its own sub-folder, so jobs
over different inputs never overwrite each other.
"""

from __future__ import annotations

import hashlib
import os
import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

WORK_DIR_SETTING = "pricewise.work.dir"
#: Raised only when the layout or meaning of saved state changes, so that an upgrade resumes where it was.
STATE_FORMAT = 1

def _setting(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if not value:
        value = spark.sparkContext.getConf().get(key, None)
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints of this session."""
    folder = _setting(spark, WORK_DIR_SETTING) or _setting(spark, "spark.checkpoint.dir")
    folder = (folder or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{folder}/checkpoints")
    return folder


@dataclass(frozen=True)
class Workspace:
    """Output locations of the jobs over one data folder."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def model(self, name: str) -> str:
        return f"{self.root}/models/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def stream(self, name: str) -> str:
        return f"{self.root}/streams/{name}"


def workspace_for(spark: SparkSession, data_root: str) -> Workspace:
    """The workspace of the jobs that read the tables in ``data_root``."""
    norm = data_root.rstrip("/")
    tag = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(norm)) or "data"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    return Workspace(f"{shared_dir(spark)}/pricewise/state-{STATE_FORMAT}/{tag}-{digest}")
