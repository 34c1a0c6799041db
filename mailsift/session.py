"""Session helpers: a sensible local session and the shared scratch folder.

Jobs that write intermediate tables, model versions or streaming checkpoints put
them under the folder the cluster names in ``spark.checkpoint.dir``. Only a
local session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, app: str = "mailsift") -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE, UTC."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or a checkpoint folder already set on
    the context). A local-mode session without one gets a fresh private folder;
    on a cluster the setting is required, because a machine-local folder is not
    visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the cluster"
            )
        root = tempfile.mkdtemp(prefix="mailsift-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "mailsift", f"{name}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint folder, and read back.

    This cuts the lineage, and the table outlives the executors that wrote it.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
