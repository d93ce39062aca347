"""Sources and sinks.

Inputs are Parquet folders or catalog tables; every reader selects the
canonical columns by name so Catalyst prunes the scan to what a job uses and
pushes its filters into the Parquet reader. Outputs are catalog tables written
with ``saveAsTable``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.schema import EVENT_SCHEMA, FEED_SCHEMA, PRODUCT_SCHEMA


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, source: str) -> DataFrame:
    """A Parquet path (anything containing a path separator) or a catalog table name."""
    if "/" in source or source.endswith(".parquet"):
        return spark.read.parquet(source)
    return spark.table(source)


def read_events(spark: SparkSession, source: str) -> DataFrame:
    """The raw events table with its canonical column names and types."""
    return _conform(read_table(spark, source), EVENT_SCHEMA)


def read_products(spark: SparkSession, source: str) -> DataFrame:
    return _conform(read_table(spark, source), PRODUCT_SCHEMA)


def read_feed(spark: SparkSession, source: str) -> DataFrame:
    return _conform(read_table(spark, source), FEED_SCHEMA)


def ensure_namespace(spark: SparkSession, table_name: str) -> None:
    """Create the database of a qualified ``db.table`` name if it is missing."""
    parts = table_name.split(".")
    if len(parts) > 1:
        db = ".".join(f"`{p}`" for p in parts[:-1])
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    return next(r.data_type for r in rows if r.col_name == "Location")


def save_table(df: DataFrame, name: str, mode: str = "overwrite",
               partition_by: tuple[str, ...] = (), path: str | None = None) -> None:
    """``saveAsTable`` that also works when an earlier session left the table's folder behind.

    An existing external table is rewritten at its own location. When a new
    managed table's default location is already occupied by files the
    catalog does not know (for example from an earlier session with an
    in-memory catalog), those files are left untouched and the table is
    created as an external table in a fresh folder under the shared
    checkpoint folder instead.
    """
    spark = df.sparkSession
    ensure_namespace(spark, name)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path is None and spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType == "EXTERNAL":
            path = table_location(spark, name)
    if path is not None:
        writer.option("path", path).saveAsTable(name)
        return
    try:
        writer.saveAsTable(name)
    except Exception as exc:
        condition = getattr(exc, "getCondition", lambda: None)()
        if condition != "LOCATION_ALREADY_EXISTS":
            raise
        writer.option("path", shared_dir(spark, "tables", name)).saveAsTable(name)


def write_table(df: DataFrame, name: str, mode: str = "overwrite") -> int:
    """Replace (``overwrite``) or extend (``append``) a named table; return its row count.

    The namespace is created when missing. The count is read back from the
    table, so it reports what a reader of the table sees after the write.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")
    spark = df.sparkSession
    save_table(df, name, mode)
    spark.catalog.refreshTable(name)
    return spark.table(name).count()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A new folder name under the cluster's shared checkpoint folder.

    That is ``spark.checkpoint.dir``, else the checkpoint folder set on the
    SparkContext. A session with neither fails: a folder of its own choice might
    be one that other machines don't see.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return "/".join([root.rstrip("/"), *parts, uuid.uuid4().hex])
