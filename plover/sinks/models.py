"""Fitted pipelines kept for other jobs, each under a name of its own.

A model counts once an empty marker file stands in its folder. The marker is written last, so a save
that died halfway is passed over, and the next one simply adds another model.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

MARKER = "_COMPLETE"


def _store(spark: SparkSession, folder: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return path, path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def publish_model(spark: SparkSession, model: PipelineModel, folder: str) -> str:
    """Save the model under ``folder`` for ``published_model`` to find; returns where it lies."""
    place = f"{folder}/model-{uuid.uuid4().hex[:12]}"
    model.write().save(place)
    path, store = _store(spark, folder)
    store.create(path(place, MARKER), False).close()
    return place


def published_model(spark: SparkSession, folder: str) -> PipelineModel | None:
    """The model last published under ``folder``, or None."""
    path, store = _store(spark, folder)
    markers = store.globStatus(path(f"{folder}/model-*/{MARKER}")) or []
    if not len(markers):
        return None
    _, newest = max((m.getModificationTime(), m.getPath().getParent().toString()) for m in markers)
    return PipelineModel.load(newest)
