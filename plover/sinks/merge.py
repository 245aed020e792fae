"""Keyed merge (upsert) into a Parquet table, keeping one row per key.

The table is partitioned by a hash bucket of the key. A batch reads only the buckets it
touches, reduces old and new rows to the winner per key, stages the result in the shared folder
and then overwrites just those buckets (dynamic partition overwrite). The winner is a pure
function of the rows, so batch order and re-runs do not change the table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plover.sinks.tables import ensure_table, table_exists

DEFAULT_BUCKETS = 64
BUCKETS_PROPERTY = "plover.buckets"
_MARK = "_buckets-"


def _attach(spark: SparkSession, name: str, location: str, schema: StructType, buckets: int) -> None:
    """Create the table, over the partitions that an earlier one left at ``location`` if there are any.

    The bucket count is part of the data's layout. It is kept beside the partitions, in the name of
    an empty folder, so it outlives the catalog entry.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in store.listStatus(path)] if store.exists(path) else []
    marked = [int(n.removeprefix(_MARK)) for n in names if n.startswith(_MARK)]
    if marked:
        buckets = marked[0]
    elif any(n.startswith("_bucket=") for n in names):
        raise ValueError(f"{location} holds buckets of unknown number")
    else:
        store.mkdirs(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, f"{_MARK}{buckets}"))
    ensure_table(spark, name, schema, location, partition_by=["_bucket"])
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{BUCKETS_PROPERTY}' = '{buckets}')")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def upsert_latest(batch: DataFrame, name: str, location: str, key: str, order: list[str],
                  work: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge ``batch`` into table ``name``: per key keep the row that sorts last by ``order``.

    Nulls sort first within ``order``, so a non-null value wins a tie against a null. ``buckets``
    counts for a new table only; an existing one keeps the number that it was made with.
    """
    spark = batch.sparkSession
    cols = batch.columns
    if not table_exists(spark, name):
        _attach(spark, name, location, batch.withColumn("_bucket", F.lit(0)).schema, buckets)
    buckets = int(spark.sql(f"SHOW TBLPROPERTIES {name} ('{BUCKETS_PROPERTY}')").first()["value"])
    incoming = batch.withColumn("_bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int"))
    touched = incoming.select("_bucket").distinct()
    existing = spark.table(name).join(touched, "_bucket", "left_semi").select(*cols, "_bucket")
    both = existing.unionByName(incoming)
    winner = F.max_by(F.struct(*cols), F.struct(*[F.col(c) for c in order]))
    merged = both.groupBy(key, "_bucket").agg(winner.alias("_row")).select(
        *[F.col("_row")[c].alias(c) for c in cols], "_bucket"
    )
    staged_path = f"{work.rstrip('/')}/stage-{uuid.uuid4().hex[:12]}"
    merged.write.mode("errorifexists").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    target = spark.table(name).columns
    with_dynamic = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        staged.select(*target).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", with_dynamic)
    spark.sql(f"REFRESH TABLE {name}")
