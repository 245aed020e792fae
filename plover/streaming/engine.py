"""Idempotent per-batch outputs, and the loop that runs a stream until it has caught up."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plover.operators.messages import first_copy


#: Keeps the state of a stream on disk beside the executor, so that it may outgrow memory.
STATE_SETTING = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def path_exists(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def write_once(df: DataFrame, path: str) -> None:
    """Write ``df`` unless an earlier attempt has already finished; readers keep the files they have seen."""
    if not path_exists(df.sparkSession, f"{path}/_SUCCESS"):
        df.write.mode("overwrite").parquet(path)


class BatchOutput:
    """A folder of per-batch Parquet outputs (``<folder>/batch_id=N``) read as one table."""

    def __init__(self, folder: str, schema: StructType | None = None):
        self.folder = folder.rstrip("/")
        self.schema = schema

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/batch_id={batch_id}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch's rows, replacing any earlier attempt of the same batch."""
        if self.schema is None:
            self.schema = df.schema
        df.write.mode("overwrite").parquet(self._path(batch_id))

    def _exists(self, spark: SparkSession) -> bool:
        return path_exists(spark, self.folder)

    def read(self, spark: SparkSession) -> DataFrame:
        """All batches written so far, each row with its ``batch_id``."""
        if not self._exists(spark):
            if self.schema is None:
                raise ValueError(f"no batch has been written to {self.folder}")
            return spark.createDataFrame([], self.schema).withColumn("batch_id", F.lit(0))
        return spark.read.option("basePath", self.folder).parquet(self.folder)

    def first_copies(self, spark: SparkSession, key: str, order: list[str]) -> DataFrame:
        """One row per key over all batches, the first by ``order``, with the ``batch_id`` that wrote it.

        A batch writes its own first copies without looking at earlier ones, so its cost doesn't
        grow with the output, and a copy that arrives late can still turn out to be the first.
        """
        return first_copy(self.read(spark), key, [*order, "batch_id"])


def run_until_caught_up(stream: DataFrame, handle: Callable[[DataFrame, int], None],
                        checkpoint: str, name: str | None = None) -> None:
    """Process everything available now in micro-batches, then stop.

    Restarting with the same ``checkpoint`` resumes after the last committed batch.
    """
    spark = stream.sparkSession
    before = spark.conf.get(STATE_SETTING)
    spark.conf.set(STATE_SETTING, DISK_STATE)
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_SETTING, before)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")
