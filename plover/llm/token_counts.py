"""Count the tokens of each document in flat token files that have no index.

A token file is a plain run of little-endian ids, with a separator id behind each document. Files
are cut into blocks that tasks read on their own. Each block is searched for the separator as one
NumPy comparison. Documents that span blocks are stitched afterwards: a running scan over one small
row per block gives each block the last separator and the number of documents before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plover.session import materialise, scratch_path


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def count_tokens(files: DataFrame, separator: int, width: int = 4, block_bytes: int = 32 << 20) -> DataFrame:
    """Tokens of every document in the files whose paths ``files.path`` lists.

    Returns ``path``, ``position`` (the document's number in its file, from 0), ``start`` (tokens
    before it, separators included), ``tokens`` (without the separator) and ``closed``, false for
    ids behind a file's last separator. Two separators in a row enclose a document of 0 tokens. An
    empty file has no documents; a null path is skipped, a repeated one counts once, other columns
    are ignored. A file that isn't a whole number of ids is an error.
    """
    if width not in (2, 4) or block_bytes < width or block_bytes % width:
        raise ValueError("width must be 2 or 4, and blocks whole numbers of ids")

    def sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for path in batch["path"]:
                store, inner = open_store(path)
                size = store.get_file_info(inner).size
                if size is None or size % width:
                    raise ValueError(f"not a file of {width}-byte ids: {path}")
                found.append((path, size))
            yield pd.DataFrame(found, columns=["path", "size"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, size, at in zip(batch["path"], batch["size"], batch["at"], strict=True):
                store, inner = open_store(path)
                with store.open_input_file(inner) as file:
                    data = file.read_at(min(block_bytes, size - at), at)
                ids = np.frombuffer(data, f"<u{width}")
                ends = np.flatnonzero(ids == separator) + at // width
                yield pd.DataFrame({"path": [path], "at": [at], "total": [size // width], "ends": [ends]})

    paths = files.select("path").where("path IS NOT NULL").distinct()
    blocks = (
        paths.mapInPandas(sizes, "path string, size long").where("size > 0")
        .select("path", "size", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(block_bytes))).alias("at"))
        .repartition(F.xxhash64("path", "at"))
    )
    spark = files.sparkSession
    found = materialise(blocks.mapInPandas(search, "path string, at long, total long, ends array<long>"),
                        scratch_path(spark, "separators"))
    before = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    last_end = F.element_at("ends", -1)
    joints = found.select("path", "at", F.size("ends").alias("n"), F.when(F.size("ends") > 0, last_end).alias("last_end")).select(
        "path", "at",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents_before"),
        F.coalesce(F.last("last_end", ignorenulls=True).over(before), F.lit(-1)).alias("end_before"),
    )
    closed = found.join(joints, ["path", "at"]).select(
        "path", "documents_before", "end_before", "ends", F.posexplode("ends").alias("i", "end")
    ).select(
        "path", (F.col("documents_before") + F.col("i")).alias("position"),
        (F.when(F.col("i") == 0, F.col("end_before")).otherwise(F.get("ends", F.col("i") - 1)) + 1).alias("start"), "end",
    ).select("path", "position", "start", (F.col("end") - F.col("start")).alias("tokens"), F.lit(True).alias("closed"))
    ending = found.groupBy("path").agg(
        F.sum(F.size("ends")).alias("position"), F.max("total").alias("total"),
        (F.coalesce(F.max(F.when(F.size("ends") > 0, last_end)), F.lit(-1)) + 1).alias("start"),
    ).where("start < total").select("path", "position", "start", (F.col("total") - F.col("start")).alias("tokens"), F.lit(False).alias("closed"))
    return closed.unionByName(ending)
