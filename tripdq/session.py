"""Where jobs keep the files they write for themselves.

Jobs that publish tables, keep streaming checkpoints or cut lineage need a folder that every
executor can reach. On a cluster that is the folder named by ``spark.checkpoint.dir``; it is read
from the session and never invented. Only a local-mode session without that setting gets a fresh
private folder, so tests and laptops work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for job output, from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new folder, which is also registered as its
    checkpoint folder. Any other session without it is an error, because a machine-local folder
    would not be visible to the executors of a cluster.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="tripdq-")
    sc.setCheckpointDir(root)
    try:
        spark.conf.set("spark.checkpoint.dir", root)
    except Exception:
        pass  # some sessions refuse core settings at runtime; the context already knows the folder
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def fresh_database(spark: SparkSession, location: str, prefix: str = "tripdq") -> str:
    """Create a uniquely named database stored under ``location`` and return its name."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}/{name}.db'")
    return name
