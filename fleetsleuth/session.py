"""Session helpers: where jobs keep intermediate and stored tables.

Jobs that cut lineage, keep streaming progress or store result tables write
below the shared folder named by ``spark.checkpoint.dir``.  On a cluster that
setting must point at storage every executor can reach; a local session
without it gets a fresh temporary folder so that tests and notebooks work.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for this application's checkpoints and tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode a new temporary folder is used; on a cluster an
    unset value is an error, because a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(_CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            f"{_CHECKPOINT_CONF} is not set; point it at shared storage reachable by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetsleuth-"))
    return sc.getCheckpointDir()


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A folder path that does not exist yet, below the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one evidence table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


ARROW_BATCH_BYTES = 4_000_000


def send_small_batches(spark: SparkSession) -> None:
    """Let Spark send Python workers about ARROW_BATCH_BYTES bytes at a time.

    By default a batch has up to 10,000 rows, however long, which takes much
    memory when each row holds a whole file.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)
