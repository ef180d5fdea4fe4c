"""Session-level helpers: shared work folders and size-checked dimension joins."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A dimension is broadcast only when it provably holds at most this many rows;
# beyond that the join is left to Spark (sort-merge, or AQE at runtime).
BROADCAST_MAX_ROWS = 200_000


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for staging, stream checkpoints and lineage cuts.

    It lives under ``spark.checkpoint.dir``, the shared folder the cluster
    names for this purpose.  Only a local-mode session without that setting
    gets a folder of its own, set once for the session.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for staging and checkpoints")
        import tempfile

        base = tempfile.mkdtemp(prefix="wxlake-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back: several uses compute it once, and lost executors lose nothing."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_dimension(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``dim`` marked for broadcast when a bounded count proves it holds at most ``max_rows`` rows."""
    return F.broadcast(dim) if dim.limit(max_rows + 1).count() <= max_rows else dim


def join_dimension(facts: DataFrame, dim: DataFrame, on, how: str = "inner",
                   max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a fact table to a small dimension.

    The dimension is broadcast only after a bounded count proves it small;
    otherwise the join stays a shuffle join, which AQE may still convert.
    Meant for stored or cheaply derived dimensions (the station table and
    its projections): the count is a job of its own, so a dimension computed
    from large inputs is better joined plainly and left to AQE, which decides
    from the measured size of the materialized side.
    """
    return facts.join(small_dimension(dim, max_rows), on, how)
