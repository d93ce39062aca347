"""Helpers shared by the text operators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession


_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 512, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into parts of few rows and bytes, so that few texts are Python objects at a time.

    A row that is larger by itself is a part of its own.
    """
    for batch in batches:
        ends = np.zeros(batch.num_rows, dtype=np.int64)
        for column in batch.columns:
            if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
                ends += pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
        np.cumsum(ends, out=ends)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = min(max(int(np.searchsorted(ends, before + size, side="right")), start + 1), start + rows)
            yield batch.slice(start, end - start)
            start = end


def unused_column(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no column that is called so."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the storage that driver and executors share.

    This is the session's ``spark.checkpoint.dir``, else the checkpoint folder
    set on the SparkContext. A session with neither cannot run the operators
    that keep intermediate tables.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in shared storage and read it back.

    Later steps then read finished files: an executor lost afterwards costs no
    recomputation, and a result used several times is computed once. While it
    is written, Spark hands texts to Python in batches of at most 1,000 rows,
    which both sides hold whole.
    """
    spark = df.sparkSession
    path = shared_folder(spark, name)
    usual = spark.conf.get(_BATCH_ROWS)
    spark.conf.set(_BATCH_ROWS, str(min(int(usual), 1000) if int(usual) > 0 else 1000))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_BATCH_ROWS, usual)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``mapInArrow`` over short slices of the input batches."""
    def run(batches):
        yield from task(slices(batches))
    return df.mapInArrow(run, schema)
