"""A lasting table that grows run by run, with a ledger of the inputs that are finished.

A run writes its rows to a partition of its own and then adds its inputs to the ledger by renaming one
folder. That rename is the commit: a run that dies before it leaves nothing that counts, and its
inputs are simply taken up again. The catalog shows the partitions of committed runs only.

    <location>/<part>/run=<id>     rows of one run, for each part of the table
    <location>/ledger/run=<id>     one row for each input that the run finished

One run at a time may write to a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from plover.sinks.tables import ensure_table

LEDGER = "ledger"


class RunTable:
    """Parts (name to DDL schema) stored under ``location`` and shown in the catalog as ``name`` and ``name_part``.

    The first part carries the plain name. ``key`` is the ledger's column that names an input.
    """

    def __init__(self, spark: SparkSession, name: str, location: str, parts: dict[str, str], key: str):
        self.spark, self.name, self.location, self.key = spark, name, location.rstrip("/"), key
        self.parts = {part: StructType.fromDDL(schema) for part, schema in parts.items()}
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._store = self._path(self.location).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.attach()

    def table_name(self, part: str) -> str:
        return self.name if part == next(iter(self.parts)) else f"{self.name}_{part}"

    def runs(self) -> list[str]:
        """Ids of all committed runs."""
        folder = self._path(f"{self.location}/{LEDGER}")
        names = [f.getPath().getName() for f in self._store.listStatus(folder)] if self._store.exists(folder) else []
        return sorted(n.removeprefix("run=") for n in names if n.startswith("run="))

    def attach(self) -> None:
        """Show every committed run in the catalog, also after a new session or a run that died on the way."""
        for part, schema in self.parts.items():
            table, folder = self.table_name(part), f"{self.location}/{part}"
            ensure_table(self.spark, table, StructType([*schema, StructField("run", StringType())]), folder, ["run"])
            shown = {r["partition"].removeprefix("run=") for r in self.spark.sql(f"SHOW PARTITIONS {table}").collect()}
            new = [run for run in self.runs() if run not in shown]
            if new:
                added = " ".join(f"PARTITION (run = '{run}') LOCATION '{folder}/run={run}'" for run in new)
                self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {added}")
                self.spark.sql(f"REFRESH TABLE {table}")

    def finished(self) -> DataFrame:
        """The inputs that committed runs finished, one row each."""
        runs = self.runs()
        if not runs:
            return self.spark.createDataFrame([], f"`{self.key}` string")
        return self.spark.read.parquet(*[f"{self.location}/{LEDGER}/run={run}" for run in runs]).select(self.key)

    def unfinished(self, rows: DataFrame) -> DataFrame:
        """The rows of inputs that no committed run finished."""
        return rows.join(self.finished(), self.key, "left_anti")

    def begin(self) -> str:
        """An id for a new run."""
        return uuid.uuid4().hex[:12]

    def write(self, run: str, part: str, rows: DataFrame) -> DataFrame:
        """Write a run's rows of one part; they don't count before ``commit``."""
        path = f"{self.location}/{part}/run={run}"
        rows.select(*self.parts[part].names).write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def commit(self, run: str, inputs: DataFrame) -> bool:
        """Make the run's rows count and its inputs finished, in one step; false if it had no inputs."""
        staged = self._path(f"{self.location}/_staged/run={run}")
        inputs.select(self.key).distinct().write.mode("errorifexists").parquet(staged.toString())
        if self.spark.read.parquet(staged.toString()).isEmpty():
            return False
        ledger = self._path(f"{self.location}/{LEDGER}")
        self._store.mkdirs(ledger)
        if not self._store.rename(staged, self._path(ledger, f"run={run}")):
            raise OSError(f"run {run} could not be committed to {self.location}")
        self.attach()
        return True
