"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replicate_rows(df: DataFrame, count_col: str, chunk: int = 10000) -> DataFrame:
    """Repeat every row ``count_col`` times (the column is dropped).

    Used to expand a (row, multiplicity) aggregate back into rows, in one pass
    over ``df``. A multiplicity is first split into chunks of at most ``chunk``
    and each chunk is expanded separately, so no array larger than ``chunk``
    is ever built and output is streamed row by row.
    """
    others = [c for c in df.columns if c != count_col]
    n = F.col(count_col).cast("bigint")
    parts = df.where(n > 0).select(
        *others, n.alias("_n"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil(n / F.lit(chunk)).cast("bigint") - 1))
        .alias("_part"))
    size = F.least(F.lit(chunk).cast("bigint"), F.col("_n") - F.col("_part") * chunk).cast("int")
    return parts.select(*others, F.explode(F.array_repeat(F.lit(True), size)).alias("_one")).drop("_one")
