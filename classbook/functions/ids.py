"""Dense, reproducible ids for appended rows without a global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classbook.functions.ranking import split_rank


def next_id(existing: DataFrame, id_col: str) -> int:
    """One more than the largest stored id (1 for an empty table). Only this scalar reaches the driver."""
    current = existing.agg(F.max(id_col).alias("m")).first()["m"]
    return 1 if current is None else int(current) + 1


def assign_ids(df: DataFrame, id_col: str, order_cols: list[str], start: int) -> DataFrame:
    """Number the rows of ``df`` from ``start`` in the order of ``order_cols`` into ``id_col``.

    ``order_cols`` must identify a row and the first must be an integer (a
    request or slot id). The rank is computed in ranges of that first column,
    each ranked in its own task and offset by the counts of the ranges before
    it, so no task sorts all new rows; the result equals
    ``start - 1 + row_number() OVER (ORDER BY order_cols)``.
    """
    keyed = df.withColumn("_all", F.lit(0))
    ranked = split_rank(keyed, ["_all"], order_cols, "_n")
    return ranked.withColumn(id_col, (F.lit(start) + F.col("_n") - 1).cast("bigint")).drop("_all", "_n")
