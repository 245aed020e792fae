"""Session construction and the shared working folder.

Jobs that write tables, models, checkpoints or quarantine files put them under the folder the
cluster names in ``spark.checkpoint.dir``; every executor can reach it, so lineage can be cut by
writing there and a lost executor never loses a written step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app: str = "plover", **conf: str) -> SparkSession:
    """A session with the settings these jobs assume (UTC, AQE, no UI); ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.variant.allowDuplicateKeys": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    When the session names none, a folder under the session's warehouse directory (the
    catalog's own shared location) becomes the checkpoint folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        folder = f"{warehouse.rstrip('/')}/_checkpoints"
        spark.sparkContext.setCheckpointDir(folder)
        folder = spark.sparkContext.getCheckpointDir() or folder
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/plover/{label}-{uuid.uuid4().hex[:12]}"


def materialise(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back, cutting its lineage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size in bytes of the files under ``path`` (a listing, not a scan)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hadoop_path).getLength())


def partitions_for(size_bytes: int, target_bytes: int = 128 << 20, limit: int = 8192) -> int:
    """A power-of-two partition count giving about ``target_bytes`` per partition."""
    wanted = max(1, -(-size_bytes // target_bytes))
    count = 1
    while count < wanted and count < limit:
        count *= 2
    return count
