"""Landed posts that honour deletion notices, whichever of post and notice arrives first.

Posts are stored by batch and bucket of their id, and so are the ids that notices name. A notice for a
stored post rewrites only the bucket folders that hold it: their other rows move to the folders of the
current batch, a record of the move is written, and then the old folders are overwritten. A batch
that is repeated finds that record and only finishes the overwriting, so no row is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions.messages import json_long, json_object, utf8_text
from plover.operators import messages as MSG
from plover.plans.messages import POST_FIELDS_SQL
from plover.session import scratch_path
from plover.sources import topics
from plover.streaming.engine import BatchOutput, path_exists, run_until_caught_up

BUCKETS = 16
POSTS = "post_id long, user_id long, text string, publish_ts timestamp_ntz, message_id string"
PLACE = "batch int, bucket int"


class ErasablePosts:
    """Posts and deletion marks under ``folder``; no stored file keeps the text of a deleted post."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        self.spark, self.folder, self.buckets = spark, folder, buckets

    def _read(self, part: str, schema: str) -> DataFrame:
        path = f"{self.folder}/{part}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def posts(self) -> DataFrame:
        return self._read("posts", f"{POSTS}, {PLACE}").where("post_id IS NOT NULL")

    def deleted(self) -> DataFrame:
        return self._read("deleted", "post_id long, batch int").select("post_id").distinct()

    def _write(self, rows: DataFrame) -> None:
        """Replace the bucket folders that ``rows`` name, and no others."""
        rows.repartition("batch", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "batch", "bucket").parquet(f"{self.folder}/posts")

    def add(self, batch_id: int, posts: DataFrame, notices: DataFrame) -> None:
        """Store a batch's posts (the columns of ``POSTS``) and the post ids of its deletion notices."""
        moved = f"{self.folder}/moved/batch={batch_id}"
        if not path_exists(self.spark, f"{moved}/_SUCCESS"):
            notices.select("post_id").distinct().write.mode("overwrite").parquet(f"{self.folder}/deleted/batch={batch_id}")
            named = self.spark.read.parquet(f"{self.folder}/deleted/batch={batch_id}")
            old = self.posts().where(F.col("batch") != batch_id)
            hit = [tuple(r) for r in old.join(named, "post_id", "left_semi").select("batch", "bucket").distinct().collect()]
            place = F.struct("batch", "bucket").isin([F.struct(F.lit(a), F.lit(b)) for a, b in hit]) if hit else F.lit(False)
            bucket = F.pmod(F.xxhash64("post_id"), F.lit(self.buckets)).cast("int")
            kept = posts.unionByName(old.where(place).drop("batch", "bucket")).join(self.deleted(), "post_id", "left_anti")
            self._write(kept.select("*", F.lit(batch_id).alias("batch"), bucket.alias("bucket")))
            self.spark.createDataFrame(hit, PLACE).write.mode("overwrite").parquet(moved)
        # Each folder that was moved keeps one empty row, which readers skip.
        emptied = self.spark.read.schema(PLACE).parquet(f"{moved}/*.parquet")
        if not emptied.isEmpty():
            self._write(self.spark.createDataFrame([(None,) * 5], POSTS).crossJoin(emptied))

    def current(self) -> DataFrame:
        """One row for each id that a post or a notice names: post_id, deleted, user_id, text."""
        posts = MSG.first_copy(self.posts().drop("batch", "bucket"), "post_id", ["publish_ts", "message_id"])
        marked = self.deleted().withColumn("deleted", F.lit(True))
        rows = posts.join(marked, "post_id", "full_outer").withColumn("deleted", F.coalesce("deleted", F.lit(False)))
        return rows.select("post_id", "deleted", *[F.when(~F.col("deleted"), F.col(c)).alias(c) for c in ("user_id", "text")])


def honour_deletions(spark: SparkSession, tables_dir: str, output: str | None = None, max_files_per_batch: int | None = None) -> DataFrame:
    """Keep the post topic's posts in line with its deletion notices.

    A notice is a JSON object with the post's integer id at ``delete.status.id``. It erases the text and user
    of a post that is stored already, and keeps a later one from being stored. Messages that are neither
    post nor notice go to ``<output>/rejects``. Calling again with the same ``output`` goes on from the checkpoint.
    """
    out = output or scratch_path(spark, "honour_deletions")
    store, rejects = ErasablePosts(spark, out), BatchOutput(f"{out}/rejects")

    def handle(batch: DataFrame, batch_id: int) -> None:
        named = json_long(json_object(utf8_text(F.col("payload"))), "$.delete.status.id")
        rows = MSG.readable_posts(batch).withColumn("deleted_id", named).persist()
        rejects.write(rows.where("reason IS NOT NULL AND deleted_id IS NULL").select("message_id", "publish_ts", "payload", "reason"), batch_id)
        posts = rows.where("reason IS NULL").select("post_id", "user_id", "text", "publish_ts", "message_id")
        store.add(batch_id, posts, rows.where("deleted_id IS NOT NULL").select(F.col("deleted_id").alias("post_id")))
        rows.unpersist()

    stream = topics.read_topic_stream(spark, tables_dir, topics.topic_table_pattern("post_messages"), max_files_per_batch)
    run_until_caught_up(stream, handle, f"{out}/checkpoint")
    return store.current()


HONOUR_DELETIONS_SQL = f"""
WITH m AS ({POST_FIELDS_SQL}),
     posts AS (SELECT post_id, arg_min({{'u': user_id, 't': text}}, (publish_ts, message_id)) AS p
               FROM m WHERE post_id IS NOT NULL AND text IS NOT NULL GROUP BY post_id),
     notices AS (SELECT DISTINCT try_cast(json_extract_string(t, '$.delete.status.id') AS BIGINT) AS post_id
                 FROM m WHERE json_type(t, '$.delete.status.id') IN ('BIGINT', 'UBIGINT'))
SELECT post_id, n.post_id IS NOT NULL AS deleted, CASE WHEN n.post_id IS NULL THEN p.u END AS user_id,
       CASE WHEN n.post_id IS NULL THEN p.t END AS text
FROM posts FULL JOIN notices n USING (post_id)
"""
