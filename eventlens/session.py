"""Session helpers: shared scratch space and settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A cluster sets this to a shared file system so that checkpoints, result
    tables and stream state survive the loss of an executor.  Only when it is
    unset (a local session, a test) do we create a folder of our own and
    register it, so later calls and ``DataFrame.checkpoint`` agree on it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        # Unset: a local session or a test.  Register a folder of our own.
        root = tempfile.mkdtemp(prefix="eventlens-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique sub-folder of the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used where several branches of a job consume the same costly
    intermediate result (a global arrival-order scan, a numbered sequence):
    it is written once to the shared checkpoint folder and read back by each
    branch, instead of being recomputed per branch, and lost executors do not
    force a recomputation from the source.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def ship_code() -> None:
    """Send this package's code with pickled task functions, so executors need not have it installed."""
    import eventlens
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(eventlens)
