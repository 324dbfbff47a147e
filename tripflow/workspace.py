"""Where jobs keep their outputs: models, landed tables, reports, stream state.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so any executor or a later session can read it.
When a local session has no such setting a fresh temporary folder is taken
and registered; on a cluster the setting is required, because a
machine-local folder would not be visible to other executors.
"""

from __future__ import annotations

import hashlib
import re
import tempfile

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="tripflow-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def dataset_key(tables_dir: str) -> str:
    """A readable, collision-safe folder name for one input folder."""
    tail = re.sub(r"[^A-Za-z0-9._-]+", "_", tables_dir.rstrip("/").split("/")[-1]) or "tables"
    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{tail}-{digest}"


def output_path(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Folder for one output of the jobs run over ``tables_dir``."""
    return "/".join([shared_root(spark), "tripflow", dataset_key(tables_dir), *parts])
