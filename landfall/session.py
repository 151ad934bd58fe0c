"""Session helpers: checkpoint and output locations.

Lineage is cut with reliable checkpoints in the folder the cluster names in
``spark.checkpoint.dir``.  Only when that setting is missing and Spark runs in
local mode (tests, notebooks) does this module pick a fresh local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_ROOT_CONF = "landfall.output.root"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder that all "
            "executors can reach"
        )
    local = tempfile.mkdtemp(prefix="landfall-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint and return the re-read frame."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the checkpoint folder and read back.

    Readers take only the columns they need, unlike those of a checkpoint.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def output_root(spark: SparkSession) -> str:
    """Folder under which the named queries write their side outputs.

    Uses ``landfall.output.root`` when set; otherwise a fresh folder under the
    checkpoint directory, so outputs land on shared storage.
    """
    configured = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark).rstrip("/")
    root = f"{base}/landfall-output-{uuid.uuid4().hex[:12]}"
    spark.conf.set(OUTPUT_ROOT_CONF, root)
    return root


def output_path(spark: SparkSession, *parts: str) -> str:
    """Join ``parts`` under :func:`output_root`."""
    return "/".join([output_root(spark), *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(target))
