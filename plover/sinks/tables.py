"""Catalog tables stored as Parquet at a chosen location.

The location should be in the shared folder, so the data outlives the session and any
executor; re-running ``ensure_table`` in a new session re-attaches the catalog entry to it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


# Table property listing the columns declared NOT NULL, comma-separated.
REQUIRED_PROPERTY = "plover.required_columns"


def _ddl(schema: StructType) -> str:
    cols = []
    for f in schema.fields:
        null = "" if f.nullable else " NOT NULL"
        cols.append(f"`{f.name}` {f.dataType.simpleString()}{null}")
    return ", ".join(cols)


def _quote(path: str) -> str:
    return path.replace("'", "\\'")


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a database (namespace) if absent; leave an existing one alone."""
    where = f" LOCATION '{_quote(location)}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{where}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def ensure_table(spark: SparkSession, name: str, schema: StructType, location: str,
                 partition_by: list[str] | None = None) -> None:
    """Create the table with its declared schema if absent; leave an existing one alone."""
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    required = ",".join(f.name for f in schema.fields if not f.nullable)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet{parts} "
        f"LOCATION '{_quote(location)}' TBLPROPERTIES ('{REQUIRED_PROPERTY}' = '{required}')"
    )


def table_schema(spark: SparkSession, name: str) -> StructType:
    """The declared schema of a table, with the nullability its definition declares.

    Parquet tables drop NOT NULL from their catalog schema, so ``ensure_table`` records the
    required columns in a table property, read back here.
    """
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    required = {c for c in props.get(REQUIRED_PROPERTY, "").split(",") if c}
    fields = [StructField(f.name, f.dataType, f.name not in required) for f in spark.table(name).schema.fields]
    return StructType(fields)


def append_table(df: DataFrame, name: str, location: str) -> None:
    """Append rows by column name, creating the table at ``location`` on first use."""
    spark = df.sparkSession
    ensure_table(spark, name, df.schema, location)
    target = spark.table(name).columns
    df.select(*target).write.mode("append").insertInto(name)


def overwrite_table(df: DataFrame, name: str, location: str) -> None:
    """Replace the table's whole contents.

    The new rows go to a fresh folder under ``location`` and the table is then pointed at it in
    one catalog change, so readers see either the old rows or the new ones, never a mix.
    """
    spark = df.sparkSession
    version = f"{location.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    if table_exists(spark, name):
        df = df.select(*spark.table(name).columns)
    df.write.mode("errorifexists").parquet(version)
    if table_exists(spark, name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{_quote(version)}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        ensure_table(spark, name, df.schema, version)


class SchemaViolation(ValueError):
    """Raised by ``checked_insert`` when rows break the target's required columns."""

    def __init__(self, table: str, violations: int):
        super().__init__(f"{violations} row(s) break the schema of {table}; nothing was inserted")
        self.table = table
        self.violations = violations


def checked_insert(df: DataFrame, name: str) -> int:
    """Insert rows into an existing table whose NOT NULL columns Parquet does not enforce.

    Rows are cast to the table's types; a row violates the schema when a required column is
    null or a value does not convert. All rows are counted in one aggregate before anything is
    written, and any violation fails the whole insert. Returns the number of rows inserted.
    """
    spark = df.sparkSession
    schema = table_schema(spark, name)
    casted = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields]
    checks = []
    for f in schema.fields:
        bad_cast = F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull()
        missing = F.col(f.name).isNull() if not f.nullable else F.lit(False)
        checks.append(bad_cast | missing)
    bad = checks[0]
    for c in checks[1:]:
        bad = bad | c
    counts = df.agg(F.count_if(bad).alias("bad"), F.count(F.lit(1)).alias("n")).first()
    if counts["bad"]:
        raise SchemaViolation(name, int(counts["bad"]))
    df.select(*casted).write.mode("append").insertInto(name)
    return int(counts["n"])


def unique_table_name(label: str) -> str:
    """A catalog name that no other run uses."""
    return f"plover_{label}_{uuid.uuid4().hex[:10]}"
